"""Batch intake jobs: model-based triage, and rule-based triage that stores the prompt with each result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.cells import FlagReading
from leadloom.inference.backends import Backend
from leadloom.inference.calls import (
    ModelCalls,
    fingerprint_requests,
    get_final_attempts,
)
from leadloom.inference.prompts import with_prompt
from leadloom.intake.rules import DEFAULT_RULES, TriageRules, triage
from leadloom.operators.relational import union_all
from leadloom.schemas import (
    CELLS,
    INT,
    INTAKE_SHEET,
    LONG,
    TEXT,
    TEXT_LIST,
    TRIAGE_RESULT,
    build_schema,
)
from leadloom.sources.outputs import current_folders, folder_number, publish
from leadloom.sources.sheet import read_sheet

_OUTCOME_SCHEMA = build_schema(row_number=LONG, item_id=LONG, attempts=INT)
ACCEPTED_SCHEMA = build_schema(_OUTCOME_SCHEMA, output=TRIAGE_RESULT)
REJECTED_SCHEMA = build_schema(
    _OUTCOME_SCHEMA, errors=TEXT_LIST, raw_response=TEXT, error_message=TEXT
)


def triage_with_model(
    items: DataFrame,
    output_dir: str,
    backend: Backend,
    max_retries: int = 1,
    flag_mode: FlagReading = FlagReading.LEXICAL,
) -> DataFrame:
    """Run model-based triage on raw ``items`` and return one row per item, whether or not its result is valid.

    Under ``output_dir``, valid results are written to ``results`` as JSON Lines and items still invalid after
    retries to ``rejected``. Both replace the previous run's output. ``calls`` retains the call logs of all runs.
    Plain sheet exports have no ``item_id``, so the row number is used instead.

    If a run is interrupted, for example by a rejected API key, the previous results remain current. Rerunning on
    the same items resumes where it stopped.
    """
    requests = with_prompt(items, flag_mode)
    if "item_id" not in requests.columns:
        requests = requests.withColumn("item_id", F.col("row_number"))
    model_calls = ModelCalls(
        backend, f"{output_dir}/calls/{_run_id(requests, output_dir, backend)}"
    )
    final_attempts = get_final_attempts(model_calls.ask(requests, max_retries))
    accepted = publish(
        final_attempts.where("is_valid").select(*ACCEPTED_SCHEMA.names),
        f"{output_dir}/results",
        file_format="json",
    )
    rejected = publish(
        final_attempts.where("NOT is_valid").select(*REJECTED_SCHEMA.names),
        f"{output_dir}/rejected",
    )
    return combine_results(accepted, rejected, *_OUTCOME_SCHEMA.names)


def _run_id(requests: DataFrame, output_dir: str, backend: Backend) -> str:
    """Return a run id that is stable until a run over these requests publishes its results.

    Backends whose calls are free to repeat do not need to resume, so they get a random id.
    """
    if not backend.calls_per_commit:
        return uuid.uuid4().hex
    published_dirs = current_folders(
        requests.sparkSession, f"{output_dir}/rejected"
    ).values()
    return f"after-{max(map(folder_number, published_dirs), default=0)}-{fingerprint_requests(requests)}"


def triage_sheet_with_lineage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_format: str = "csv",
    rules: TriageRules = DEFAULT_RULES,
) -> DataFrame:
    """Run rule-based triage on an exported sheet and publish each result with its lineage.

    Each row in ``<output_dir>/cases`` contains the ``row_number``, all raw cells as ``input``, the ``prompt`` that
    would be sent to a model, and the four result fields.
    """
    sheet = read_sheet(spark, input_dir, file_format)
    extra_cols = sheet.columns[len(INTAKE_SHEET) :]
    requests = with_prompt(sheet, rules.flag_reading, extra_cols)
    cell_cols = [
        F.col("input")[name].alias(name)
        for name in (*CELLS, *extra_cols)
        if name.lower() not in requests.columns
    ]
    results = triage(requests.select("*", *cell_cols), rules).select(
        *requests.columns, *TRIAGE_RESULT.names
    )
    return publish(results, f"{output_dir}/cases")


def combine_results(
    accepted: DataFrame, rejected: DataFrame, *columns: str
) -> DataFrame:
    """Union both outputs and select ``columns``, ``is_valid`` and the result fields (null for rejected rows)."""
    return union_all([accepted, rejected]).select(
        *columns, F.col("output").isNotNull().alias("is_valid"), "output.*"
    )
