"""Tests that approximate aggregations stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from leadloom.plans import sql
from leadloom.plans.customers import (
    APPROX_HEAVY_ACCOUNTS_SQL,
    approx_active_accounts,
    approx_heavy_accounts,
)
from leadloom.plans.performance import approx_deal_value_quantiles
from leadloom.schemas import MONEY, SALES_TEAMS
from tests.comparing import assert_matches_sql, run_sql
from tests.odd_tables import write_rows


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write enough deals per group to exceed every sketch's capacity, with the heavy-hitter accounts last."""
    folder = tmp_path_factory.mktemp("crowded")
    row_id = F.col("id")
    spark.range(200_000).select(
        F.lit("Ada").alias("sales_agent"),
        F.concat(F.lit("P"), row_id % 2).alias("product"),
        F.when(row_id < 190_000, row_id % 120_001)
        .otherwise(-F.floor(F.log(200_000 - row_id)))
        .cast("string")
        .alias("account"),
        F.lit("Won").alias("deal_stage"),
        F.add_months(F.lit(date(2024, 1, 1)), (row_id % 3).cast("int")).alias(
            "close_date"
        ),
        (row_id * row_id / 100 + F.when(row_id > 150_000, 9 * 10**15).otherwise(-5))
        .cast(MONEY)
        .alias("close_value"),
    ).write.parquet(str(folder / "deals.parquet"))
    write_rows(folder / "sales_teams.parquet", SALES_TEAMS, [("Ada", None, "East")])
    return str(folder)


@pytest.fixture(params=["odd_dir", "sample_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_accounts_are_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        f"""
        SELECT {sql.PRODUCT_KEY}, {sql.CLOSE_MONTH}, count(*), count(DISTINCT account) FROM deals
        WHERE deal_stage = 'Won' AND COLUMNS(['account', 'product', 'close_date']) IS NOT NULL GROUP BY CUBE (1, 2)
        """,
        data_dir,
    )
    estimates = {
        tuple(row[:3]): row.approx_accounts
        for row in approx_active_accounts(spark, data_dir).collect()
    }
    assert estimates == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    _, exact = run_sql(
        f"""
        SELECT regional_office, {sql.CLOSE_MONTH}, count(*), list(close_value ORDER BY close_value)
        FROM deals JOIN sales_teams USING (sales_agent)
        WHERE deal_stage = 'Won' AND COLUMNS(['regional_office', 'close_date', 'close_value']) IS NOT NULL GROUP BY ALL
        """,
        data_dir,
    )
    estimates = {
        tuple(row[:3]): row[3:]
        for row in approx_deal_value_quantiles(spark, data_dir).collect()
    }
    assert estimates.keys() == {row[:3] for row in exact}
    for office, month, n, values in exact:
        for probability, estimate in zip(
            (0.5, 0.9, 0.99), estimates[office, month, n], strict=True
        ):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.005 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )


def test_approx_heavy_accounts_finds_all_heavy_hitters(spark, crowded_dir):
    assert_matches_sql(
        approx_heavy_accounts(spark, crowded_dir),
        APPROX_HEAVY_ACCOUNTS_SQL,
        crowded_dir,
    )
