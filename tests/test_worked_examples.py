"""Tests that run plans on a small synthetic dataset and check hand-computed results and column types."""

from __future__ import annotations

import json
import math
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from leadloom.plans.catalogue import PLANS
from tests.comparing import assert_rows_equal
from tests.odd_tables import write_tables


def make_deal(
    deal_id: str,
    agent: str,
    product: str,
    stage: str,
    engage_day: str,
    close_day: str = "",
    value: int | None = None,
):
    dates = [
        date.fromisoformat(f"2024-{day}") if day else None
        for day in (engage_day, close_day)
    ]
    return (
        deal_id,
        agent,
        product,
        None,
        stage,
        *dates,
        None if value is None else Decimal(value),
    )


def make_timestamp(day: str) -> datetime:
    return datetime.fromisoformat(f"2024-{day}")


def make_deal_change(
    change_id: int,
    deal_id: str,
    day: str,
    stage: str | None,
    agent: str = "Ada",
    value: int | None = None,
):
    deal_fields = (
        make_deal(deal_id, agent, "AX Pro", stage, "", day if value else "", value)[1:]
        if stage
        else [None] * 7
    )
    return (
        change_id,
        deal_id,
        make_timestamp(day),
        make_timestamp(day),
        stage is None,
        *deal_fields,
    )


def reading(item_id: int, row_number: int, day: str, name: str, age: str | None = "30"):
    return item_id, row_number, make_timestamp(day), name, age, None, None, None, None


def make_reply(item_id: int, urgency: str, instruments: str, attempt: int = 1):
    result = dict(
        client_name="A",
        recommended_instruments=list(instruments),
        rationale="",
        urgency_flag=urgency,
    )
    return (
        10 * item_id + attempt,
        item_id,
        attempt,
        make_timestamp("07-01"),
        "m",
        None,
        None,
        None,
        None,
        json.dumps(result),
    )


TABLES = {
    "sales_teams": [("Ada", "Max", "East"), ("Bo", "Nel", "East")],
    "products": [("AX Pro", "AX", Decimal(1000)), ("Solo", "AX", Decimal(3000))],
    "deals": [
        make_deal("a", "Ada", "AX Pro", "Won", "01-29", "01-31", 100),
        make_deal("b", "Ada", "axpro", "Won", "01-30", "02-02", 150),
        make_deal("c", "Bo", "AX Pro", "Won", "02-01", "02-02", 250),
        make_deal("d", "Bo", "AX Pro", "Lost", "01-29", "01-31", 0),
        make_deal("e", "Nobody", "Solo", "Won", "02-01", "02-11", 40),
        make_deal("f", "Ada", "AX Pro", "Engaging", "01-31"),
    ],
    "deal_changes": [
        make_deal_change(1, "f", "07-01", "Engaging"),
        make_deal_change(2, "f", "07-03", "Engaging", "Bo"),
        make_deal_change(3, "f", "08-02", "Won", "Bo", 250),
        make_deal_change(5, "g", "07-12", "Engaging"),
        make_deal_change(4, "g", "07-10", "Prospecting"),
        make_deal_change(4, "g", "07-10", "Prospecting"),
        make_deal_change(6, "g", "07-13", "Prospecting"),
        make_deal_change(7, "g", "07-17", "Lost"),
        make_deal_change(8, "g", "08-20", None),
    ],
    "intake_feed": [
        reading(1, 2, "07-01", "Ann"),
        reading(1, 2, "07-01", "Ann"),
        reading(2, 3, "07-01", "Ben"),
    ],
    "intake_sweeps": [
        *(
            reading(11, 2, "07-08", "Ann"),
            reading(12, 3, "07-08", "Ben"),
            reading(13, 4, "07-08", "Cy"),
        ),
        *(reading(21, 2, "07-15", "Ann"), reading(22, 3, "07-15", "ben", None)),
        *(
            reading(31, 2, "07-22", "Ann"),
            reading(32, 3, "07-22", "ben", None),
            reading(33, 4, "07-22", "Cy", "31"),
        ),
    ],
    "model_replies": [
        *(
            make_reply(1, "Low", "XY"),
            make_reply(11, "Low", "YXX"),
            make_reply(21, "urgent", "Z"),
            make_reply(21, "Low", "XY", attempt=2),
        ),
        *(
            make_reply(2, "Low", "X"),
            make_reply(12, "High", ""),
            make_reply(33, "High", "X"),
        ),
    ],
    "review_messages": [
        (
            1,
            1,
            "Kim",
            make_timestamp("07-02"),
            make_timestamp("07-02"),
            "",
            "High",
            ["Y", "Z"],
        ),
        (
            2,
            2,
            "Kim",
            make_timestamp("07-02"),
            make_timestamp("07-02"),
            " approved",
            None,
            None,
        ),
    ],
}

MONEY_TYPE = "decimal(28,2)"
CUBE_CELLS = [
    (0, "2024-01", "East", 2, 1, 50.0, 100, 2.0),
    (0, "2024-02", "East", 2, 2, 100.0, 400, 2.0),
    (0, "2024-02", None, 1, 1, 100.0, 40, 10.0),
    (2, "2024-01", None, 2, 1, 50.0, 100, 2.0),
    (2, "2024-02", None, 3, 3, 100.0, 440, 14 / 3),
    (4, None, "East", 4, 3, 75.0, 500, 2.0),
    (4, None, None, 1, 1, 100.0, 40, 10.0),
    (6, None, None, 5, 4, 80.0, 540, 4.0),
]
# Expected column types and rows, keyed by plan name.
EXPECTED = {
    "deal_stage_history": (
        "string bigint string string timestamp_ntz timestamp_ntz boolean",
        [
            (
                "f",
                1,
                "Engaging",
                "Ada",
                make_timestamp("07-01"),
                make_timestamp("07-03"),
                False,
            ),
            (
                "f",
                2,
                "Engaging",
                "Bo",
                make_timestamp("07-03"),
                make_timestamp("08-02"),
                False,
            ),
            ("f", 3, "Won", "Bo", make_timestamp("08-02"), None, True),
            (
                "g",
                1,
                "Prospecting",
                "Ada",
                make_timestamp("07-10"),
                make_timestamp("07-12"),
                False,
            ),
            (
                "g",
                2,
                "Engaging",
                "Ada",
                make_timestamp("07-12"),
                make_timestamp("07-13"),
                False,
            ),
            (
                "g",
                3,
                "Prospecting",
                "Ada",
                make_timestamp("07-13"),
                make_timestamp("07-17"),
                False,
            ),
            (
                "g",
                4,
                "Lost",
                "Ada",
                make_timestamp("07-17"),
                make_timestamp("08-20"),
                False,
            ),
        ],
    ),
    "stage_transitions": (
        "string string bigint bigint double double",
        [
            ("Engaging", "Won", 1, 1, 0.5, 32.0),
            ("Engaging", "Prospecting", 1, 1, 0.5, 1.0),
            ("Prospecting", "Engaging", 1, 1, 0.5, 2.0),
            ("Prospecting", "Lost", 1, 1, 0.5, 4.0),
        ],
    ),
    # The win probabilities satisfy engaging = (1 + prospecting) / 2 and prospecting = engaging / 2.
    "stage_win_chance": (
        "string string bigint double",
        [("axpro", "Engaging", 2, 2 / 3), ("axpro", "Prospecting", 2, 1 / 3)],
    ),
    "stage_volume_month_end": (
        "string string bigint",
        [
            (month, stage, deal_count)
            for month, counts in {
                "2024-07": (0, 1, 4, 2),
                "2024-08": (0, 0, 5, 1),
            }.items()
            for stage, deal_count in zip(
                ("Prospecting", "Engaging", "Won", "Lost"), counts
            )
        ],
    ),
    "close_time_survival": (
        "string bigint bigint bigint double",
        [
            ("axpro", 1, 5, 1, 0.8),
            ("axpro", 2, 4, 2, 0.4),
            ("axpro", 3, 2, 1, 0.2),
            ("solo", 10, 1, 1, 0.0),
        ],
    ),
    "open_deals_by_day": (
        "string date bigint bigint bigint",
        [
            ("East", date(2024, 1, 29), 2, 0, 2),
            ("East", date(2024, 1, 30), 1, 0, 3),
            ("East", date(2024, 1, 31), 1, 2, 2),
            ("East", date(2024, 2, 1), 1, 0, 3),
            ("East", date(2024, 2, 2), 0, 2, 1),
        ],
    ),
    "open_revenue_forecast": (
        "string string bigint double double",
        [("axpro", "2024-07", 1, 0.75, 125.0)],
    ),
    "revenue_forecast_backtest": (
        f"string string double double bigint {MONEY_TYPE} double",
        [
            ("axpro", "2024-07", 0.75, 125.0, 0, 0, 0.0),
            ("axpro", "2024-08", 0.0, 0.0, 1, 250, 2.0),
        ],
    ),
    "revenue_growth_split": (
        f"string string bigint {MONEY_TYPE} {MONEY_TYPE} double double",
        [
            ("axpro", "2024-01", 1, 100, None, None, None),
            ("axpro", "2024-02", 2, 400, 300, 100.0, 200.0),
            ("solo", "2024-02", 1, 40, None, None, None),
        ],
    ),
    "win_rate_stability": (
        "string string bigint bigint double double",
        [
            ("East", "2024-01", 2, 1, 50.0, -0.5 / math.sqrt(0.375)),
            ("East", "2024-02", 2, 2, 75.0, 0.5 / math.sqrt(0.375)),
        ],
    ),
    "team_rollup": (
        f"string string string bigint bigint bigint {MONEY_TYPE} double",
        [
            ("manager", "East", "Max", 1, 2, 2, 250, 250.0),
            ("manager", "East", "Nel", 1, 2, 1, 250, 250.0),
            ("manager", None, None, 1, 1, 1, 40, 40.0),
            ("office", "East", None, 2, 4, 3, 500, 250.0),
            ("office", None, None, 1, 1, 1, 40, 40.0),
            ("total", None, None, 3, 5, 4, 540, 180.0),
        ],
    ),
    # There is only one product series, so each cube cell appears twice: grouped by series and rolled up.
    "kpi_cube": (
        f"int string string string bigint bigint double {MONEY_TYPE} double",
        [
            (grouping_id + (series is None), month, office, series, *measures)
            for grouping_id, month, office, *measures in CUBE_CELLS
            for series in ("AX", None)
        ],
    ),
    "regional_kpis_with_changes": (
        f"string string bigint bigint double {MONEY_TYPE}",
        [
            ("East", "2024-01", 2, 1, 50.0, 100),
            ("East", "2024-02", 2, 2, 100.0, 400),
            ("East", "2024-08", 1, 1, 100.0, 250),
        ],
    ),
    "price_cycle_correlation": ("bigint double double", [(2, 1.0, 4.0)]),
    "cohort_close_timing": (
        f"string string int bigint {MONEY_TYPE} double",
        [
            ("2024-01", "2024-01", 0, 1, 100, 0.5),
            ("2024-01", "2024-02", 1, 1, 150, 1.0),
            ("2024-02", "2024-02", 0, 2, 290, 1.0),
        ],
    ),
    "reconcile_missed_rows": (
        "bigint timestamp_ntz bigint" + " string" * 6,
        [(4, make_timestamp("07-08"), 2, "Cy", "31", None, None, None, None)],
    ),
    "sweep_snapshot_diff": (
        "timestamp_ntz bigint string array<string>",
        [
            *(
                (make_timestamp("07-08"), row_number, "added", [])
                for row_number in (2, 3, 4)
            ),
            (make_timestamp("07-15"), 3, "edited", ["name", "age"]),
            (make_timestamp("07-15"), 4, "removed", []),
            (make_timestamp("07-22"), 4, "added", []),
        ],
    ),
    "model_consistency": (
        "bigint " * 5 + "boolean",
        [(2, 1, 3, 1, 1, True), (3, 2, 2, 2, 2, False)],
    ),
    "instrument_edit_report": (
        "string string bigint bigint bigint bigint double double",
        [
            ("m", "X", 2, 1, 1, 0, 0.5, 1.0),
            ("m", "Y", 2, 1, 0, 0, 1.0, 1.0),
            ("m", "Z", 2, 0, 0, 1, None, 0.0),
        ],
    ),
    "lead_advice_coverage": (
        "bigint string bigint string",
        [
            (2, "released", 1, "High"),
            (3, "outdated", 2, "Low"),
            (4, "sweep_only", 33, "High"),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


def check_plan(session, name: str, data_dir: str) -> None:
    result_df, (expected_types, expected_rows) = (
        PLANS[name].run(session, data_dir),
        EXPECTED[name],
    )
    assert [dtype for _, dtype in result_df.dtypes] == expected_types.split()
    assert_rows_equal(result_df, expected_rows)


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_matches_hand_computed_result(side_by_side, worked_dir, name):
    side_by_side(partial(check_plan, data_dir=worked_dir))
