"""Registry of all plans by name, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans import (
    approvals,
    crm_loading,
    customers,
    dashboard,
    deal_changes,
    deal_steps,
    intake_sheet,
    model_audits,
    model_triage,
    performance,
    predictions,
    rule_triage,
    timing,
)

_MODULES = (
    dashboard,
    deal_steps,
    crm_loading,
    performance,
    timing,
    customers,
    deal_changes,
    intake_sheet,
    rule_triage,
    model_triage,
    model_audits,
    approvals,
    predictions,
)


@dataclass(frozen=True)
class Plan:
    """A plan function and its optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The first line of the plan function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


# Register every public function defined in a plan module.
PLANS = {
    name: Plan(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
