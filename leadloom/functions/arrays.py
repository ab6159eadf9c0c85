"""Array helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order. Null conditions count as false."""
    # concat supports whole-stage codegen, whereas filtering an array with a lambda does not.
    empty_array = F.array().cast("array<string>")
    return F.concat(
        empty_array,
        *[
            F.when(cond, F.array(F.lit(label))).otherwise(empty_array)
            for label, cond in conditions.items()
        ],
    )
