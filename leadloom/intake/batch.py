"""Rule-based batch intake job: reads an exported sheet and writes one JSON result per client."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.intake.results import find_invalid_fields
from leadloom.intake.rules import (
    DEFAULT_RULES,
    TriageRules,
    triage,
    unknown_instruments,
)
from leadloom.schemas import TRIAGE_RESULT
from leadloom.sources.outputs import publish
from leadloom.sources.sheet import read_sheet


def triage_sheet(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_format: str = "json",
    rules: TriageRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply the triage rules to the sheet exported to ``input_dir``, then publish and return the results."""
    return publish_results(
        triage(read_sheet(spark, input_dir, file_format), rules), output_dir
    )


def publish_results(results: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``<output_dir>/results`` with one JSON line per result, nested under an ``output`` key.

    The job fails if a result violates the reply schema or names an instrument that the office does not draft,
    since only a bug in the rules can cause that.
    """
    output = F.col("output")
    errors = F.concat(
        find_invalid_fields(output),
        unknown_instruments(output["recommended_instruments"]),
    )
    error_message = F.format_string(
        "The result for row %s is invalid: %s", "row_number", F.array_join(errors, ", ")
    )
    validated = F.when(F.size(errors) > 0, F.raise_error(error_message)).otherwise(
        output
    )
    records = results.select(
        "row_number", F.struct(*TRIAGE_RESULT.names).alias("output")
    ).withColumn("output", validated)
    return publish(records, f"{output_dir}/results", file_format="json").select(
        "row_number", "output.*"
    )
