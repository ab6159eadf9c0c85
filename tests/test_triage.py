"""Tests for intake normalization and rule-based triage. All client data is synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from itertools import product
from pathlib import Path

import pytest

from leadloom.cli import main
from leadloom.functions.cells import FlagReading
from leadloom.functions.strict_json import row_as_json
from leadloom.functions.text import sentence_count
from leadloom.inference.validation import validate
from leadloom.intake.batch import publish_results
from leadloom.intake.profiles import normalize
from leadloom.intake.rules import (
    DEFAULT_RULES,
    INSTRUMENTS,
    triage,
    unknown_instruments,
)
from leadloom.schemas import INTAKE_SHEET, TRIAGE_RESULT
from leadloom.sources.outputs import read_output
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def all_kinds(spark):
    """Return one row for each combination of input values that the rules distinguish."""
    combinations = product(
        ["44", "45", "64", "65", None],
        ["Married", "Single", None],
        *[["yes", "no"]] * 3,
    )
    return spark.createDataFrame(
        [(n, None, *row) for n, row in enumerate(combinations)], INTAKE_SHEET
    )


@pytest.mark.parametrize(
    ("cells", "urgency", "instrument_numbers"),
    [
        (("68", "Married", "true", "true", "true"), "High", [1, 2, 4, 5, 6, 7, 8, 9]),
        (("32", "Single", "false", "false", "false"), "Low", [1, 5, 6, 7, 8]),
        (("45", "Divorced", "true", "true", "false"), "Medium", [2, 4, 5, 6, 7, 8, 10]),
        (("55", "Married", "true", "false", "true"), "High", [2, 4, 5, 6, 7, 8, 9]),
        (("30", "Married", None, "x", None), "Medium", [2, 4, 5, 6, 7, 8]),
        (("44", "", "x", None, None), "Low", [1, 5, 6, 7, 8, 10]),
        ((None, None, "x", None, None), "Medium", [1, 5, 6, 7, 8]),
    ],
)
def test_triage_of_typical_clients(spark, cells, urgency, instrument_numbers):
    result = triage(
        spark.createDataFrame([(2, "Ann Lee", *cells)], INTAKE_SHEET)
    ).first()
    assert (result.client_name, result.urgency_flag) == ("Ann Lee", urgency)
    assert result.recommended_instruments == [
        INSTRUMENTS[number - 1] for number in instrument_numbers
    ]


def test_minor_children_and_complex_assets_raise_urgency(spark):
    sheet = spark.createDataFrame(
        [
            ("a", "30", "Single", True, 0),
            ("b", "30", "Single", None, 2),
            ("c", "30", "Single", None, 1),
        ],
        "name string, age string, marital_status string, has_minor_children boolean, complex_asset_count int",
    )
    assert_rows_equal(
        triage(sheet).select("name", "urgency_flag", "reasons"),
        [
            ("a", "High", ["minor_children"]),
            ("b", "High", ["complex_assets"]),
            ("c", "Low", ["straightforward"]),
        ],
    )


@pytest.mark.parametrize("reading", FlagReading)
def test_normalize_is_idempotent(all_kinds, reading):
    assert_rows_equal(normalize(normalize(all_kinds), reading), normalize(all_kinds))


def test_normalize_handles_numeric_and_missing_flags(spark):
    sheet = spark.createDataFrame(
        [(1, 0.0), (2, float("nan")), (3, None), (4, -2.0)],
        "age int, has_children double",
    )
    assert_rows_equal(
        normalize(sheet), [(age, age == 4, False, False) for age in (1, 2, 3, 4)]
    )


def test_each_reason_set_has_unique_single_sentence_rationale(all_kinds):
    rows = (
        triage(all_kinds)
        .select("reasons", "rationale", sentence_count("rationale"))
        .distinct()
        .collect()
    )
    assert (
        len({tuple(row.reasons) for row in rows})
        == len({row.rationale for row in rows})
        == len(rows)
    )
    assert {row[2] for row in rows} == {1}


def test_rule_results_pass_model_reply_validation(all_kinds):
    replies = triage(all_kinds).select(
        row_as_json(*TRIAGE_RESULT.names).alias("raw_response")
    )
    validation_df = (
        validate(replies)
        .select("is_valid", unknown_instruments("output.recommended_instruments"))
        .distinct()
    )
    assert_rows_equal(validation_df, [(True, [])])


@pytest.mark.parametrize(
    ("mistake", "complaint"),
    [
        ({"instrument_conditions": {"Magic Trust": "true"}}, "Magic Trust"),
        ({"urgency_conditions": {"Now": "true"}}, "urgency_flag"),
    ],
)
def test_invalid_rules_fail_the_job(all_kinds, tmp_path, mistake, complaint):
    with pytest.raises(Exception, match=f"is invalid: {complaint}"):
        publish_results(
            triage(all_kinds, replace(DEFAULT_RULES, **mistake)), str(tmp_path)
        )


def test_cli_writes_one_json_envelope_per_client(spark, tmp_path, capsys):
    (tmp_path / "sheet.csv").write_text(
        ",".join(INTAKE_SHEET.names) + "\n2,Ann Lee,30,Single,,,FALSE\n"
    )
    for flag_mode, urgency in [("lexical", "Low"), ("truthy", "High")]:
        main(
            [
                "triage",
                str(tmp_path / "sheet.csv"),
                str(tmp_path / "out"),
                "--flags",
                flag_mode,
            ]
        )
        folder = Path(capsys.readouterr().out.strip().removeprefix("file:"))
        (record,) = [
            json.loads(line)
            for file in folder.glob("*.json")
            for line in file.read_text().splitlines()
        ]
        assert list(record["output"]) == TRIAGE_RESULT.names
        assert (record["row_number"], record["output"]["urgency_flag"]) == (2, urgency)


@pytest.mark.parametrize(
    ("column", "high", "low"),
    [("has_minor_children", "x", "No"), ("complex_asset_count", "2 or 3", "1")],
)
def test_single_optional_column_is_passed_to_rules_and_prompt(
    spark, tmp_path, column, high, low
):
    lines = [
        ",".join([*INTAKE_SHEET.names, column, "prompt"]),
        f"2,Ann,30,,,,,{high},mine",
        f"3,Bo,30,,,,,{low},",
    ]
    (tmp_path / "sheet.csv").write_text("\n".join(lines))
    main(["triage-cases", str(tmp_path / "sheet.csv"), str(tmp_path / "out")])
    ann, bo = (
        read_output(spark, f"{tmp_path}/out/cases").orderBy("row_number").collect()
    )
    assert (ann.urgency_flag, bo.urgency_flag, ann.input.prompt) == (
        "High",
        "Low",
        "mine",
    )
    assert ann.prompt.endswith(
        f'"has_business":false,"{column}":"{high}","prompt":"mine"}}'
    )
    assert bo.prompt.endswith(f'"{column}":"{low}","prompt":null}}')
