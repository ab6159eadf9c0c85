"""Test dashboard metrics on a nine-deal dataset small enough to verify by hand."""

from __future__ import annotations

import re

import pytest

from leadloom import schemas
from leadloom.cli import main
from leadloom.plans.catalogue import PLANS
from leadloom.sales import kpis
from leadloom.sales.dashboard import publish_dashboard
from leadloom.sales.deals import enrich
from leadloom.sources.csv_files import read_csv
from leadloom.sources.outputs import read_output
from tests.comparing import assert_rows_equal

EXPORT = {
    "deals": """opportunity_id,sales_agent,product,account,deal_stage,engage_date,close_date,close_value
o1,a1,AXPro,c1,Won,2017-01-01,2017-01-11,100
o2,a1,ax pro,c1,Won,2017-01-01,2017-01-16,200
o3,a2,BZ Lite,c1,Lost,2017-01-05,2017-01-20,0
o4,a2,BZ Lite,,Won,2017-02-01,2017-02-04,
o5,zz,Unlisted,c1,Won,2017-02-01,2017-02-11,50
o6,a3,AX Pro,c1,Lost,2017-02-01,2017-03-01,0
o7,a3,AX Pro,c1,Engaging,2017-03-01,,
o8,a1,AX Pro,c1,Won,2017-03-01,,70
o9,a3,AX Pro,c1,won,2017-03-01,2017-03-02,5
""",
    "sales_teams": "sales_agent,manager,regional_office\na1,m,Central\na2,m,East\na3,m,West\n",
    "products": "product,series,sales_price\nAX Pro,AX,100\nBZ Lite,BZ,5\n",
}
METRICS = [
    (1, 1, "Prospecting", 0.0),
    (1, 2, "Engaging", 1.0),
    (1, 3, "Won", 5.0),
    (1, 4, "Lost", 2.0),
    (2, 1, "2017-01", 66.7),
    (2, 2, "2017-02", 100.0),
    (2, 3, "2017-03", 0.0),
    (3, 1, "East", 1.0),
    (3, 2, "Central", 3.0),
    (4, 1, "2017-01", 300.0),
    (4, 2, "2017-02", 50.0),
    (5, 1, "BZ Lite", 3.0),
    (5, 2, "AX Pro", 12.5),
]


@pytest.fixture
def export(tmp_path):
    for name, text in EXPORT.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return tmp_path


@pytest.fixture
def facts(spark, export):
    return kpis.deal_facts(
        enrich(
            *[
                read_csv(spark, f"{export}/{name}.csv", schemas.TABLES[name])
                for name in EXPORT
            ]
        )
    )


def test_publishes_all_metrics_partitioned_by_metric_no(spark, export):
    dashboard = publish_dashboard(spark, str(export), str(export / "out"))
    assert_rows_equal(dashboard.metrics, METRICS)
    assert (dashboard.total_deals, dashboard.won_count) == (9, 5)
    assert len(list(export.glob("out/metrics/*/metric_no=*"))) == 5


def test_average_win_rate_is_unweighted_mean_of_monthly_rates(facts):
    assert_rows_equal(kpis.headline_kpis(facts), [(9, 5, 3, (66.7 + 100.0 + 0.0) / 3)])


def test_chart_rows_are_sorted_by_position(facts):
    assert kpis.won_by_region(facts).collect() == [
        (1, "East", 1, 25.0),
        (2, "Central", 3, 75.0),
    ]
    assert [row.position for row in kpis.stage_volume(facts).collect()] == [1, 2, 3, 4]


def test_cli_rerun_overwrites_metrics(spark, export, caplog):
    main(["dashboard", str(export), str(export / "out")])
    (export / "one.csv").write_text(
        EXPORT["deals"].splitlines()[0] + "\no7,a3,AX Pro,c1,Engaging,2017-03-01,,\n"
    )
    main(["dashboard", str(export), str(export / "out"), "--deals", "one.csv"])
    assert_rows_equal(
        read_output(spark, f"{export}/out/metrics").groupBy("metric_no").sum("value"),
        [(1, 1.0)],
    )
    assert "9 deals, 5 of them won" in caplog.text


def test_incomplete_export_fails_job_before_writing(spark, export):
    with pytest.raises(SystemExit, match="No CSV file or folder at .*absent.csv"):
        main(["dashboard", str(export), str(export / "out"), "--deals", "absent.csv"])
    (export / "products.csv").write_text("product\nAX Pro\n")
    with pytest.raises(SystemExit, match="products.csv lacks the columns series"):
        main(["dashboard", str(export), str(export / "out")])
    assert not (export / "out").exists()


def test_parses_month_first_dates_and_counts_unparseable_values(spark, export):
    month_first_csv = re.sub(r"(\d{4})-0?(\d+)-0?(\d+)", r"\2/\3/\1", EXPORT["deals"])
    (export / "deals.csv").write_text(month_first_csv.replace("3/2/2017", "2017"))
    dashboard = publish_dashboard(spark, str(export), str(export / "out"))
    assert_rows_equal(dashboard.metrics, METRICS)
    assert dashboard.unreadable_dates == {"engage_date": 0, "close_date": 1}


def test_unparseable_date_column_fails_job_unless_pattern_is_provided(spark, export):
    (export / "deals.csv").write_text(EXPORT["deals"].replace("-", "."))
    with pytest.raises(SystemExit, match="None of the 9 values of engage_date"):
        main(["dashboard", str(export), str(export / "out")])
    assert not (export / "out").exists()
    main(
        ["dashboard", str(export), str(export / "out"), "--date-pattern", "yyyy.MM.dd"]
    )
    assert read_output(spark, f"{export}/out/metrics").count() == len(METRICS)


def test_region_share_and_sort_order_match_dashboard(spark, odd_dir):
    chart_df = PLANS["kpi_won_by_region"].run(spark, odd_dir)
    for plan_name in ("region_share", "sort_by_measure"):
        actual_df = PLANS[plan_name].run(spark, odd_dir)
        assert_rows_equal(actual_df, chart_df.select(*actual_df.columns))
