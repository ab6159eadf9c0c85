"""Dashboard job that transforms the three CRM CSV exports into one chart-ready metrics table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom import schemas
from leadloom.functions.dates import DATE_FORMATS, parse_date
from leadloom.sales import kpis
from leadloom.sales.deals import enrich
from leadloom.session import run_concurrently
from leadloom.sources.csv_files import read_csv
from leadloom.sources.date_styles import infer_date_styles
from leadloom.sources.outputs import publish
from leadloom.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_DEAL_COLUMNS = (
    "sales_agent",
    "product",
    "deal_stage",
    "engage_date",
    "close_date",
    "close_value",
)


class UnreadableDatesError(ValueError):
    """Raised when a date column has non-empty values but none of them can be parsed."""


@dataclass(frozen=True)
class CrmExport:
    """File names and CSV options for the CRM exports. Each name refers to a file or a directory of files.

    If ``date_pattern`` is unset, each date column is parsed with the format that matches most of its values.
    """

    deals: str = "deals.csv"
    sales_teams: str = "sales_teams.csv"
    products: str = "products.csv"
    missing_tokens: tuple[str, ...] = ()
    date_pattern: str | None = None
    multiline: bool = True


@dataclass(frozen=True)
class Dashboard:
    """Published metrics, with deal counts and the number of unparseable values per date column."""

    metrics: DataFrame
    total_deals: int
    won_count: int
    unreadable_dates: Mapping[str, int]


def publish_dashboard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    export: CrmExport = CrmExport(),
) -> Dashboard:
    """Read the exports from ``input_dir`` and publish the metrics to ``output_dir``.

    Raises ``FileNotFoundError``, ``MissingColumnsError`` or ``UnreadableDatesError`` before anything is published.
    """

    def read_export(name: str, schema: StructType, *required_cols: str) -> DataFrame:
        read_schema = schemas.dates_as_text(
            StructType([schema[column] for column in required_cols])
        )
        return read_csv(
            spark,
            f"{input_dir}/{name}",
            read_schema,
            export.missing_tokens,
            multiline=export.multiline,
        )

    deals, teams, products = run_concurrently(
        spark,
        lambda: read_export(export.deals, schemas.DEALS, *_DEAL_COLUMNS),
        lambda: read_export(
            export.sales_teams, schemas.SALES_TEAMS, "sales_agent", "regional_office"
        ),
        lambda: read_export(export.products, schemas.PRODUCTS, "product", "series"),
    )

    patterns = dict.fromkeys(schemas.DEAL_DATES, export.date_pattern)
    facts, date_stats = _build_facts_with_date_stats(deals, teams, products, patterns)
    # No value matches both ISO and another format, so inference is only needed if ISO parses under half the values.
    if not export.date_pattern and any(
        2 * parsed < non_empty for non_empty, parsed in date_stats.values()
    ):
        for inferred in (
            infer_date_styles(deals, schemas.DEAL_DATES)
            .where(F.col("style").isNotNull())
            .collect()
        ):
            log.info("Reading %s in the style %s", inferred.column_name, inferred.style)
            patterns[inferred.column_name] = DATE_FORMATS[inferred.style]
        facts, date_stats = _build_facts_with_date_stats(
            deals, teams, products, patterns
        )

    for name, (non_empty, parsed) in date_stats.items():
        if non_empty and not parsed:
            raise UnreadableDatesError(
                f"None of the {non_empty:,} values of {name} is a date; give their pattern"
            )
        if parsed < non_empty:
            log.warning(
                "%s of the %s values of %s are no dates",
                f"{non_empty - parsed:,}",
                f"{non_empty:,}",
                name,
            )
    unparseable_counts = {
        name: non_empty - parsed for name, (non_empty, parsed) in date_stats.items()
    }
    return _publish(facts, products, output_dir, unparseable_counts)


def _build_facts_with_date_stats(
    deals: DataFrame,
    teams: DataFrame,
    products: DataFrame,
    patterns: Mapping[str, str | None],
) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
    """Parse date strings and return the facts with (non-empty, parsed) counts per date column, in a single pass."""
    date_cols = {
        name: parse_date(F.col(name), pattern) for name, pattern in patterns.items()
    }
    parsed_deals = deals.withColumns(
        {f"has_{name}": F.col(name) != "" for name in date_cols} | date_cols
    )
    non_empty_counts = [
        F.count_if(f"has_{name}").alias(f"has_{name}") for name in date_cols
    ]
    obs = Observation()
    observed_deals = parsed_deals.observe(
        obs, *non_empty_counts, *[F.count(name).alias(name) for name in date_cols]
    )
    facts, metrics = materialize_with_metrics(
        _build_facts(observed_deals, teams, products), count=F.count("*")
    )
    # Spark prunes empty stages from the plan, which also removes the observation.
    return facts, {
        name: (obs.get[f"has_{name}"], obs.get[name]) if metrics["count"] else (0, 0)
        for name in date_cols
    }


def publish_metrics(
    deals: DataFrame, teams: DataFrame, products: DataFrame, output_dir: str
) -> Dashboard:
    """Overwrite ``<output_dir>/metrics`` with the five metrics, partitioned by ``metric_no``."""
    return _publish(
        materialize(_build_facts(deals, teams, products)),
        products,
        output_dir,
        unreadable_dates={},
    )


def _build_facts(deals: DataFrame, teams: DataFrame, products: DataFrame) -> DataFrame:
    return kpis.aggregate_facts(kpis.deal_facts(enrich(deals, teams, products)))


def _publish(
    facts: DataFrame,
    products: DataFrame,
    output_dir: str,
    unreadable_dates: Mapping[str, int],
) -> Dashboard:
    metrics, (total_deals, won_count) = run_concurrently(
        facts.sparkSession,
        lambda: publish(
            kpis.metric_table(facts, products),
            f"{output_dir}/metrics",
            partition_by=("metric_no",),
        ),
        kpis.totals(facts).first,
    )
    log.info(
        "Published the metrics of %s deals, %s of them won",
        f"{total_deals:,}",
        f"{won_count:,}",
    )
    return Dashboard(metrics, total_deals, won_count, unreadable_dates)
