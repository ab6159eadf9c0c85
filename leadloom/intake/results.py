"""Validation of triage results produced by either the rules or a model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.arrays import labels_where
from leadloom.intake.rules import URGENCIES


def find_invalid_fields(result: Column) -> Column:
    """Return the missing or invalid fields of a result struct. Empty strings, empty lists and any name are valid."""
    instruments = result["recommended_instruments"]
    urgency = result["urgency_flag"]
    return labels_where(
        {
            "client_name": result["client_name"].isNull(),
            "recommended_instruments": instruments.isNull()
            | F.exists(instruments, F.isnull),
            "rationale": result["rationale"].isNull(),
            "urgency_flag": urgency.isNull() | ~urgency.isin(*URGENCIES),
        }
    )
