"""The system message, reply schema and prompt builders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.cells import FlagReading
from leadloom.functions.strict_json import row_as_json
from leadloom.intake.profiles import normalize
from leadloom.intake.rules import INSTRUMENTS, URGENCIES
from leadloom.operators.relational import named
from leadloom.schemas import CELLS, INTAKE_SHEET, TRIAGE_RESULT, get_extra_columns

# The first line of every prompt.
PROFILE_HEADING = "Client Profile to Analyze:"

SYSTEM_MESSAGE = f"""\
You advise an estate-planning office on new clients. Each message holds one client's profile.

Reply with a single JSON object and nothing around it. It has these keys:
client_name: the client's full name, as a string.
recommended_instruments: an array of names, spelt exactly as in this list: {"; ".join(INSTRUMENTS)}.
rationale: a string of one to three sentences on why they suit the client.
urgency_flag: "High", "Medium" or "Low".

Rate a client High from age 65, or with a business, minor children or several complex assets. Otherwise rate
them Medium from age 45, when married with property, or when their affairs are moderately complex. Rate the
rest Low."""

# The JSON Schema that model replies must conform to. Validation enforces the same constraints.
REPLY_SCHEMA = {
    "type": "object",
    "properties": {
        "client_name": {"type": "string"},
        "recommended_instruments": {"type": "array", "items": {"type": "string"}},
        "rationale": {"type": "string"},
        "urgency_flag": {"type": "string", "enum": list(URGENCIES)},
    },
    "required": TRIAGE_RESULT.names,
}


def build_profile_prompt(
    extra_columns: Sequence[Column] = (), heading: str = PROFILE_HEADING
) -> Column:
    """Build a prompt from the heading, followed by the sheet row and ``extra_columns`` as one line of JSON."""
    return F.concat(
        F.lit(f"{heading}\n"), row_as_json(*INTAKE_SHEET.names, *extra_columns)
    )


def with_prompt(
    raw: DataFrame,
    flag_mode: FlagReading = FlagReading.LEXICAL,
    extra_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace the cell columns with a ``prompt`` for the normalized profile and an ``input`` struct of raw values.

    ``extra_columns`` names the non-standard columns to include unchanged in both. It defaults to all of the sheet's
    extra columns.
    """
    extra_columns = (
        get_extra_columns(raw.columns) if extra_columns is None else extra_columns
    )
    base_columns = [named(name) for name in raw.columns if name not in extra_columns]
    profiles = normalize(
        raw.select(
            *base_columns, F.struct(*CELLS, *map(named, extra_columns)).alias("input")
        ),
        flag_mode,
    )
    prompt = build_profile_prompt(
        [F.col("input")[name].alias(name) for name in extra_columns]
    )
    return profiles.withColumn("prompt", prompt).drop(*CELLS)


def build_repair_prompt(prompt: Column, raw_response: Column, errors: Column) -> Column:
    """Build a retry prompt from the previous prompt (if known), its reply and the validation errors."""
    error_summary = F.concat(
        F.lit("It failed these checks: "), F.array_join(errors, ", "), F.lit(".")
    )
    feedback = F.concat(
        F.lit("Your last reply was:\n"), raw_response, F.lit("\n"), error_summary
    )
    instruction = F.lit("Reply again with one valid JSON object only.")
    return F.concat_ws(
        "\n\n",
        prompt,
        F.coalesce(feedback, F.lit("Your last reply did not arrive.")),
        instruction,
    )
