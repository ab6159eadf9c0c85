"""Rule-based triage: urgency, recommended legal instruments and the reasons for both.

Rules are SQL conditions over a normalized profile, so an office can replace them without changing the jobs. They may
use ``has_minor_children`` and ``complex_asset_count``, which default to false and null when the column is missing. The
default rules are a starting point for a lawyer's review, not legal advice.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.arrays import labels_where
from leadloom.functions.cells import FlagReading, leading_int, to_flag
from leadloom.intake.profiles import normalize
from leadloom.schemas import TEXT

# Urgency levels, most urgent first.
HIGH, MEDIUM, LOW = URGENCIES = ("High", "Medium", "Low")

# Canonical names of the instruments that the office drafts.
INSTRUMENTS = (
    "Last Will and Testament",
    "Revocable Living Trust",
    "Irrevocable Trust",
    "Pour-Over Will",
    "Healthcare Directive (Living Will)",
    "Durable Power of Attorney (Financial)",
    "Healthcare Power of Attorney",
    "Beneficiary Designations Review",
    "Business Succession Plan",
    "Guardianship Designation",
)

OPTIONAL_COLUMNS = ("has_minor_children", "complex_asset_count")

_SENIOR = "age >= 65"
_COMPLEX_ASSETS = "complex_asset_count >= 2"
_HAS_ASSETS = "(owns_property OR has_business)"
_MARRIED_WITH_PROPERTY = "(marital_status = 'Married' AND owns_property)"
_UNMARRIED_PARENT = "(has_children AND marital_status <> 'Married')"


@dataclass(frozen=True)
class Reason:
    """A named condition that explains a triage result, with a phrase that completes "the client ..."."""

    name: str
    condition: str
    phrase: str


STRAIGHTFORWARD = Reason("straightforward", "true", "has a straightforward profile")


@dataclass(frozen=True)
class TriageRules:
    """Triage rules for one office. A condition that evaluates to null is treated as false."""

    urgency_conditions: Mapping[str, str]
    """SQL condition per urgency level. The first match applies, and the default is Low."""

    instrument_conditions: Mapping[str, str]
    """SQL condition per instrument. Every match is recommended, in this order."""

    explanations: tuple[Reason, ...]
    flag_reading: FlagReading = FlagReading.LEXICAL

    def urgency(self) -> Column:
        """Return the profile's urgency level."""
        levels = [
            F.when(F.expr(condition), level)
            for level, condition in self.urgency_conditions.items()
        ]
        return F.coalesce(*levels, F.lit(LOW))

    def instruments(self) -> Column:
        """Return the instruments recommended for the profile."""
        return labels_where(
            {
                name: F.expr(condition)
                for name, condition in self.instrument_conditions.items()
            }
        )

    def reasons(self) -> Column:
        """Return the names of the matching reasons, or just ``straightforward`` if none match."""
        matched = labels_where(
            {reason.name: F.expr(reason.condition) for reason in self.explanations}
        )
        return F.when(F.size(matched) > 0, matched).otherwise(
            F.array(F.lit(STRAIGHTFORWARD.name))
        )

    def rationale(self) -> Column:
        """Build one sentence that lists the matching reasons."""
        phrases = F.concat_ws(
            ", ",
            *[
                F.when(F.expr(reason.condition), reason.phrase)
                for reason in self.explanations
            ],
        )
        clause = F.when(phrases == "", STRAIGHTFORWARD.phrase).otherwise(
            F.regexp_replace(phrases, ",(?!.*,)", " and")
        )
        return F.concat(F.lit("The plan reflects that the client "), clause, F.lit("."))


DEFAULT_RULES = TriageRules(
    urgency_conditions={
        HIGH: f"{_SENIOR} OR has_business OR has_minor_children OR {_COMPLEX_ASSETS}",
        # A lead with an unknown age is never rated Low.
        MEDIUM: f"age >= 45 OR age IS NULL OR {_MARRIED_WITH_PROPERTY}",
    },
    instrument_conditions={
        "Last Will and Testament": f"{_SENIOR} OR NOT {_HAS_ASSETS}",
        "Revocable Living Trust": _HAS_ASSETS,
        "Pour-Over Will": _HAS_ASSETS,
        "Healthcare Directive (Living Will)": "true",
        "Durable Power of Attorney (Financial)": "true",
        "Healthcare Power of Attorney": "true",
        "Beneficiary Designations Review": "true",
        "Business Succession Plan": "has_business",
        "Guardianship Designation": _UNMARRIED_PARENT,
    },
    explanations=(
        Reason("senior", _SENIOR, "is a senior of 65 or more"),
        Reason("midlife", "age BETWEEN 45 AND 64", "is in midlife"),
        Reason("unknown_age", "age IS NULL", "is of unknown age"),
        Reason("business", "has_business", "runs a business"),
        Reason("property", "owns_property", "owns property"),
        Reason(
            "married_with_property",
            _MARRIED_WITH_PROPERTY,
            "is married with property to pass on",
        ),
        Reason("unmarried_parent", _UNMARRIED_PARENT, "is an unmarried parent"),
        Reason("minor_children", "has_minor_children", "has minor children"),
        Reason("complex_assets", _COMPLEX_ASSETS, "holds several complex assets"),
    ),
)


def triage(raw_df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """Normalize raw rows and add the four triage result columns and ``reasons``. Supports streaming DataFrames."""
    result_columns = {
        "client_name": F.coalesce("name", F.lit("")),
        "recommended_instruments": rules.instruments(),
        "rationale": rules.rationale(),
        "urgency_flag": rules.urgency(),
        "reasons": rules.reasons(),
    }
    profiles = with_optional_columns(
        normalize(raw_df, rules.flag_reading), rules.flag_reading
    )
    return profiles.withColumns(result_columns).drop(
        *[name for name in OPTIONAL_COLUMNS if name not in raw_df.columns]
    )


def with_optional_columns(
    df: DataFrame, mode: FlagReading = FlagReading.LEXICAL
) -> DataFrame:
    """Add any missing optional columns and parse both into the types that the rules expect."""
    padded = df.withColumns(
        {
            name: F.lit(None).cast(TEXT)
            for name in OPTIONAL_COLUMNS
            if name not in df.columns
        }
    )
    minors, assets = OPTIONAL_COLUMNS
    return padded.withColumns(
        {
            minors: to_flag(F.col(minors), mode, padded.schema[minors].dataType),
            assets: leading_int(F.col(assets)),
        }
    )


def urgency_rank(urgency: Column) -> Column:
    """Return 1 for High, 2 for Medium and 3 for Low."""
    return F.array_position(F.lit(list(URGENCIES)), urgency)


def unknown_instruments(recommended: Column | str) -> Column:
    """Return the distinct recommended names that are not in ``INSTRUMENTS``, in order of appearance."""
    return F.array_except(recommended, F.lit(list(INSTRUMENTS)))


def instrument_demand(triaged: DataFrame) -> DataFrame:
    """Count leads by urgency and recommended instrument, for planning drafting work."""
    exploded = triaged.select(
        "urgency_flag", F.explode("recommended_instruments").alias("instrument")
    )
    return exploded.groupBy("urgency_flag", "instrument").agg(
        F.count("*").alias("leads")
    )
