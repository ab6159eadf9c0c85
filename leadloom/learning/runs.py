"""Outputs of a training run."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from leadloom.sources.outputs import publish

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelRun:
    """The ``scores`` and ``report`` tables in a run's output directory, which also contains the saved ``model``."""

    scores: DataFrame
    report: DataFrame


def finish_run(scores: DataFrame, report: DataFrame, output_dir: str) -> ModelRun:
    """Publish and log the holdout evaluation ``report``, which must be small enough to collect."""
    published = publish(report, f"{output_dir}/report")
    if log.isEnabledFor(logging.INFO):
        for row in published.collect():
            log.info("Held out: %s", row.asDict())
    return ModelRun(scores, published)
