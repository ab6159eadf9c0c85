"""Round-trip tests for files, outputs and stored tables, including reruns and interrupted writes."""

from __future__ import annotations

import csv
import json
import random
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from leadloom import workspace
from leadloom.cli import main
from leadloom.sales.ingest import load_dimensions
from leadloom.schemas import DATE, INTAKE_SHEET, LONG, TEXT, build_schema
from leadloom.session import default_settings
from leadloom.sources import stores
from leadloom.sources.csv_files import (
    MissingColumnsError,
    read_csv,
    read_csv_inferred,
    read_csv_text,
    write_csv,
)
from leadloom.sources.outputs import publish, read_output
from leadloom.sources.sheet import SHEET_FORMATS, export_sheet, read_sheet
from leadloom.sources.stores import BatchLog, KeyedTable, TotalsTable
from tests.comparing import assert_rows_equal

KEY_AMOUNT_SCHEMA = build_schema(key=TEXT, amount=LONG)


def generate_edge_case_strings(count: int) -> list[str | None]:
    rng = random.Random(0)
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "é🌿",
        "NA",
        "\x00",
        "\x85",
    ]
    return [None, "", "x" * 100_000] + [
        "".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(count)
    ]


def simulate_interrupted_write(folder: Path) -> None:
    """Delete the only ``_SUCCESS`` marker under ``folder`` to simulate a crash just before the write commits."""
    (marker,) = folder.rglob("_SUCCESS")
    marker.unlink()


def test_csv_round_trip_preserves_text_and_distinguishes_null_from_empty(
    spark, tmp_path
):
    texts = generate_edge_case_strings(500)
    schema = build_schema(first=TEXT, last=TEXT)
    rows = [(None, None), *zip(texts, reversed(texts))]
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "t"))
    assert_rows_equal(read_csv(spark, str(tmp_path / "t"), schema), rows)


@pytest.mark.parametrize("multiline", [True, False])
def test_csv_columns_are_resolved_by_name_and_cast(spark, tmp_path, multiline):
    (tmp_path / "t.csv").write_bytes(
        "day,extra,n\r\n1/31/2024,x,NA\r\n2/31/2024,x,7\r\n".encode("utf-8-sig")
    )
    df = read_csv(
        spark,
        str(tmp_path / "t.csv"),
        build_schema(n=LONG, day=DATE),
        ("NA",),
        "M/d/yyyy",
        multiline,
    )
    assert_rows_equal(df, [(None, date(2024, 1, 31)), (7, None)])


@pytest.mark.parametrize(
    ("breaks", "ending"), [(False, "\n"), (True, "\n"), (True, "\r\n")]
)
def test_large_csv_is_split_across_partitions(spark, tmp_path, breaks, ending):
    texts = [
        text
        for text in generate_edge_case_strings(20_000)[3:]
        if breaks or not {"\r", "\n"} & set(text)
    ]
    texts.insert(5000, ("a line\n" if breaks else "no end") * 20_000)
    with open(tmp_path / "t.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator=ending).writerows(
            [("amount", "key"), *enumerate(texts)]
        )
    small_splits = {
        "spark.sql.files.maxPartitionBytes": "30k",
        "spark.sql.files.openCostInBytes": "30k",
    }
    with default_settings(spark, small_splits):
        rows = (
            read_csv(spark, str(tmp_path / "t.csv"), KEY_AMOUNT_SCHEMA)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_rows_equal(
        [row[:2] for row in rows],
        read_csv(spark, str(tmp_path / "t.csv"), KEY_AMOUNT_SCHEMA),
    )
    assert_rows_equal(
        [(row.amount, row.key) for row in rows],
        enumerate(text.replace(ending, "\n") for text in texts),
    )
    assert len({row.task for row in rows}) > 4


@pytest.mark.parametrize(
    "marked",
    [range(3, 4), range(3, 5000, 2500), range(5000)],
    ids=["one", "two", "all"],
)
def test_unescaped_quotes_do_not_corrupt_records_in_large_csv(spark, tmp_path, marked):
    rows = [
        (str(n), '12" pipe' if n in marked else "pipe", f"first\nsecond\nthird {n}", "")
        for n in range(5000)
    ]
    if len(marked) == len(rows):
        rows = [(*row[:3], '3"') for row in rows]
    (tmp_path / "t.csv").write_text(
        "n,item,note,size\n" + "".join('{},{},"{}",{}\n'.format(*row) for row in rows)
    )
    small_splits = {
        "spark.sql.files.maxPartitionBytes": "30k",
        "spark.sql.files.openCostInBytes": "30k",
    }
    with default_settings(spark, small_splits):
        assert_rows_equal(
            read_csv_text(spark, str(tmp_path / "t.csv")).drop("size"),
            [row[:3] for row in rows],
        )


def test_partial_and_invalid_dates_parse_as_null(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "day\n2017\n2017-01-05 junk\n2017-02-30\n2017-01-05\n"
    )
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "t.csv"), build_schema(day=DATE)),
        [(None,)] * 3 + [(date(2017, 1, 5),)],
    )


def test_date_format_is_inferred_per_upload_and_column(spark, tmp_path, capsys):
    uploads = {
        "a": [("3/7/2023", "7/3/2023"), ("2023", "13/3/2023"), ("", "3/13/2023 x")],
        "b": [
            ("7 Mar 2023", "2023/03/07"),
            ("2023-03-07", "2023/02/30"),
            ("1 Apr 2023", ""),
        ],
        "c": [("2023-03-07", "soon"), ("3/7/2023", "")],
    }
    for name, date_pairs in uploads.items():
        header = "engage_date,close_date,opportunity_id,sales_agent,product,account,deal_stage,close_value"
        lines = [
            f"{engage_date},{close_date},{name}{n},,,,,"
            for n, (engage_date, close_date) in enumerate(date_pairs)
        ]
        (tmp_path / f"{name}.csv").write_text("\n".join([header, *lines]))
    main(["load-exports", str(tmp_path), str(tmp_path / "out")])
    assert [
        tuple(json.loads(line).values())
        for line in capsys.readouterr().out.splitlines()
    ] == [
        ("a", "close_date", "day_first", 3, 1),
        ("a", "engage_date", "month_first", 2, 1),
        ("b", "close_date", "year_first", 2, 1),
        ("b", "engage_date", "month_name", 3, 1),
        ("c", "close_date", None, 1, 1),
        ("c", "engage_date", "iso", 2, 1),
    ]
    mar_7 = date(2023, 3, 7)
    deals_df = read_output(spark, f"{tmp_path}/out/deals")
    dated_df = deals_df.select("opportunity_id", "engage_date", "close_date").dropna(
        thresh=2
    )
    partial_rows = [
        ("a1", None, date(2023, 3, 13)),
        ("b2", date(2023, 4, 1), None),
        ("c0", mar_7, None),
    ]
    assert_rows_equal(
        dated_df, [("a0", mar_7, mar_7), ("b0", mar_7, mar_7), *partial_rows]
    )


def test_numbers_exceeding_max_decimal_precision_stay_exact(spark, tmp_path):
    long_prefix = "1" + "0" * 38
    lines = [
        f"{long_prefix}1,{'9' * 21}",
        f"{long_prefix}2,0.{'0' * 18}1",
        f"{long_prefix}0,-0.00",
        f"+0{long_prefix}0.0,0",
    ]
    (tmp_path / "t.csv").write_text("\n".join(["code,mixed", *lines]))
    profile = load_dimensions(
        spark, {"t": str(tmp_path / "t.csv")}, str(tmp_path / "out")
    )
    assert_rows_equal(
        profile, [("t", "code", "number", 4, 0, 3), ("t", "mixed", "number", 4, 0, 3)]
    )
    assert sorted(
        row.code for row in read_output(spark, f"{tmp_path}/out/t").collect()
    ) == [long_prefix + n for n in "0012"]


def test_errors_name_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="t.csv"):
        read_csv(spark, str(tmp_path / "t.csv"), KEY_AMOUNT_SCHEMA)
    (tmp_path / "t.csv").write_text("key\na\n")
    with pytest.raises(MissingColumnsError, match="amount"):
        read_csv(spark, str(tmp_path / "t.csv"), KEY_AMOUNT_SCHEMA)


def test_only_plain_decimals_are_inferred_as_numeric(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "count,list.price,code,day,unused\n007,0.10,1e3,2024-01-01,NA\nN/A,-12345678901234567.8,2,2024-01-02,\n"
    )
    df = read_csv_inferred(spark, str(tmp_path / "t.csv"))
    assert df.columns == ["count", "list.price", "code", "day", "unused"]
    assert_rows_equal(
        df,
        [
            (7, Decimal("0.1"), "1e3", "2024-01-01", None),
            (None, Decimal("-12345678901234567.8"), "2", "2024-01-02", None),
        ],
    )


def test_cli_loads_and_profiles_dimension(spark, tmp_path, capsys):
    (tmp_path / "prices.csv").write_text("name,price\na,1.0\nNA,1\n")
    main(
        ["load-dimensions", str(tmp_path), str(tmp_path / "out"), "--tables", "prices"]
    )
    profiles = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert_rows_equal(
        profiles,
        [("prices", "name", "text", 2, 1, 1), ("prices", "price", "number", 2, 0, 1)],
    )
    assert_rows_equal(
        read_output(spark, f"{tmp_path}/out/prices"), [("a", 1), (None, 1)]
    )


@pytest.mark.parametrize("file_format", SHEET_FORMATS)
def test_sheet_export_round_trip(spark, tmp_path, file_format):
    rows = [
        (n, cell, "045", cell, "TRUE", "n/a", cell)
        for n, cell in enumerate(generate_edge_case_strings(100))
    ]
    export_sheet(
        spark.createDataFrame(rows, INTAKE_SHEET), str(tmp_path / "sheet"), file_format
    )
    assert_rows_equal(read_sheet(spark, str(tmp_path / "sheet"), file_format), rows)


@pytest.mark.parametrize("file_format", SHEET_FORMATS)
def test_sheet_preserves_extra_columns_in_order(spark, tmp_path, file_format):
    schema = build_schema(
        INTAKE_SHEET, **dict.fromkeys(["z. notes", "origin", "a`b"], TEXT)
    )
    rows = [(2, *"abcdef", "one", "", "three"), (3, *[None] * 8, "only")]
    export_sheet(
        spark.createDataFrame(rows, schema), str(tmp_path / "sheet"), file_format
    )
    sheet = read_sheet(spark, str(tmp_path / "sheet"), file_format)
    assert sheet.columns == schema.names
    assert_rows_equal(sheet, rows)


def test_typed_json_values_are_read_as_strings(spark, tmp_path):
    (tmp_path / "sheet.json").write_text(
        '{"row_number": 2, "age": 68, "has_children": true, "has_business": false}'
    )
    assert_rows_equal(
        read_sheet(spark, str(tmp_path), "json"),
        [(2, None, "68", None, "true", None, "false")],
    )


def test_publish_replaces_output_only_on_success(spark, tmp_path):
    path = str(tmp_path / "output")
    with pytest.raises(FileNotFoundError):
        read_output(spark, path)
    for run_id in range(11):
        publish(spark.range(run_id, run_id + 1, numPartitions=1), path)
    with pytest.raises(Exception, match="broken"):
        publish(
            spark.range(1).select(F.raise_error("broken").cast("long").alias("id")),
            path,
        )
    assert_rows_equal(read_output(spark, path), [(10,)])


def test_batch_log_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), KEY_AMOUNT_SCHEMA)
    log.append(0, spark.createDataFrame([("lost", 0)], KEY_AMOUNT_SCHEMA))
    simulate_interrupted_write(tmp_path)
    assert_rows_equal(log.read(), [])
    for batch_id, key in [(0, "a"), (0, "replayed"), (1, "b")]:
        log.append(batch_id, spark.createDataFrame([(key, 1)], KEY_AMOUNT_SCHEMA))
    assert_rows_equal(log.read(), [("a", 1, 0), ("b", 1, 1)])


def test_batch_log_compaction_reduces_directories_read(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), build_schema(id=LONG), fold_every=2)
    for batch_id in [*range(15), 3]:
        log.append(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert_rows_equal(log.read(), [(n, n) for n in range(15)])
    assert_rows_equal(log.read(3), [(3, 3)])
    assert (log.last_batch_id(), log.has(3), log.has(15)) == (14, True, False)
    assert len({Path(file).parent for file in log.read().inputFiles()}) == 4


@pytest.mark.parametrize("key_bytes", [2**20, 400], ids=["at once", "in turns"])
def test_lookup_prunes_buckets_and_avoids_shuffle(
    spark, tmp_path, monkeypatch, no_broadcasts, key_bytes
):
    monkeypatch.setattr(stores, "KEY_BYTES", key_bytes)
    table = KeyedTable(spark, str(tmp_path), build_schema(id=LONG), ["id"])
    table.load(spark.range(1000))
    assert (
        0
        < len(table.versions(spark.range(2)).inputFiles())
        <= len(table.read().inputFiles()) / 4
    )
    versions = table.versions(spark.range(950, 1050))
    assert (
        "Exchange hash" not in versions._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows_equal(versions, [(n, -1) for n in range(950, 1000)])


@pytest.mark.parametrize(
    ("untouched", "snapshots"), [(1, 3), (20_000, 1)], ids=["rewritten", "folded"]
)
def test_keyed_table_upserts_match_dict_across_compactions(
    spark, tmp_path, untouched, snapshots
):
    rng = random.Random(0)
    expected = {"a": 0, None: 0} | {str(rng.random()): 0 for _ in range(untouched)}
    table = KeyedTable(
        spark, str(tmp_path), KEY_AMOUNT_SCHEMA, ["key"], batches_per_compaction=2
    )
    table.load(spark.createDataFrame(expected.items(), KEY_AMOUNT_SCHEMA))
    for batch_id in range(6):
        batch = dict.fromkeys(rng.sample(["a", "b", "c", "", None], 2), batch_id + 1)
        table.upsert(batch_id, spark.createDataFrame(batch.items(), KEY_AMOUNT_SCHEMA))
        assert_rows_equal(
            table.replaced_by(batch_id),
            [(key, expected[key]) for key in batch if key in expected],
        )
        expected |= batch
        assert_rows_equal(table.read(), expected.items())
    assert len(list(tmp_path.glob("snapshots/*"))) == snapshots

    table.load(spark.createDataFrame([("a", -1)], KEY_AMOUNT_SCHEMA))
    table.upsert(1, spark.createDataFrame([("a", -1)], KEY_AMOUNT_SCHEMA))
    keys_df = spark.createDataFrame(
        [("a",), (None,), (None,), ("absent",)], "key string"
    )
    assert_rows_equal(
        table.lookup(keys_df), [("a", expected["a"]), (None, expected[None])]
    )


def test_totals_table_updates_only_keys_in_batch(spark, tmp_path):
    totals = TotalsTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA, ["key"])
    totals.load(
        spark.createDataFrame([("a", 5), ("b", 5), (None, 5)], KEY_AMOUNT_SCHEMA)
    )
    for _ in range(2):
        totals.add(0, spark.createDataFrame([(None, -5), ("c", 1)], KEY_AMOUNT_SCHEMA))
    assert_rows_equal(totals.changed_by(0), [(None, 0), ("c", 1)])
    assert_rows_equal(totals.read(), [("a", 5), ("b", 5), (None, 0), ("c", 1)])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_tables_cleans_up_on_exit_and_preserves_result(spark):
    with workspace.temporary_tables(spark) as persist_result:
        intermediate_df = workspace.materialize(spark.range(3))
        files = intermediate_df.inputFiles()
        result = persist_result(intermediate_df.where("id > 0"))
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )
    assert_rows_equal(result, [(1,), (2,)])


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
