"""Tests for prompts, validation, retries and clients. All replies, client names and API keys are synthetic."""

from __future__ import annotations

import json
import math
import random
import re
import threading
import uuid
from dataclasses import replace
from datetime import datetime
from urllib.error import HTTPError, URLError

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadloom.cli import main
from leadloom.functions.cells import FlagReading
from leadloom.inference.backends import ClientBackend, ReplayBackend
from leadloom.inference.batch import triage_with_model
from leadloom.inference.calls import (
    ModelCalls,
    build_audit_trail,
    repair_logged_replies,
)
from leadloom.inference.clients import (
    AccessDeniedError,
    ChatClient,
    Completion,
    complete_batches,
)
from leadloom.inference.prompts import REPLY_SCHEMA, SYSTEM_MESSAGE, with_prompt
from leadloom.inference.retrieval import with_legal_context
from leadloom.inference.review import gate_model_advice
from leadloom.inference.validation import validate
from leadloom.intake.rules import INSTRUMENTS, triage
from leadloom.schemas import INTAKE_FEED, INTAKE_SHEET, REVIEW_MESSAGES, TRIAGE_RESULT
from leadloom.sources.outputs import read_output
from leadloom.sources.tables import Tables
from leadloom.workspace import temporary_tables
from tests.comparing import assert_rows_equal
from tests.odd_tables import EDGE_CASE_REPLIES

VALID_RESULT = {
    "client_name": "A",
    "recommended_instruments": ["B", "C"],
    "rationale": "D.",
    "urgency_flag": "Low",
}


def validate_reply_in_python(text: str | None) -> tuple:
    """Return the expected ``(errors, output)`` for a reply, using Python's JSON parser as the reference."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        value = json.loads(
            (text or "").strip("\t\n\v\f\r "),
            object_pairs_hook=reject_duplicate_keys,
            parse_constant=int,
        )
    except ValueError:
        return ["not_json"], None
    if not isinstance(value, dict):
        return ["not_object"], None
    name, instruments, rationale, urgency = fields = [
        value.get(name) for name in TRIAGE_RESULT.names
    ]
    checks = [
        isinstance(name, str),
        isinstance(instruments, list)
        and all(isinstance(instrument, str) for instrument in instruments),
        isinstance(rationale, str),
        urgency in ("High", "Medium", "Low"),
    ]
    return [name for name, ok in zip(TRIAGE_RESULT.names, checks) if not ok], (
        fields if all(checks) else None
    )


def test_validation_matches_strict_parser_on_corrupted_replies(spark):
    rng = random.Random(0)
    fragments = [
        *'"",,:[]{} \\\n\t\x00/0',
        "null",
        "true",
        '\\"',
        "\\u0041",
        '","',
        '"x":1,',
        '"rationale":"",',
        "é",
    ]

    def generate_corrupted_reply() -> str:
        text = json.dumps(
            VALID_RESULT, separators=rng.choice([(",", ":"), (", ", ": ")])
        )
        for _ in range(rng.randrange(3)):
            start = rng.choice(
                [match.end() for match in re.finditer(r'^|["\[\]{},:]', text)]
            )
            text = (
                text[:start]
                + rng.choice(["", *fragments])
                + text[start + rng.choice([0, 0, 1, 3]) :]
            )
        return text

    replies = {*EDGE_CASE_REPLIES, *(generate_corrupted_reply() for _ in range(20_000))}
    validated_df = validate(
        spark.createDataFrame([(text,) for text in replies], "raw_response string")
    )
    assert_rows_equal(
        validated_df.select("raw_response", "errors", "output"),
        [(text, *validate_reply_in_python(text)) for text in replies],
    )


def test_validates_replies_exceeding_spark_parser_limits(spark):
    extra_fields = [
        f'"n": {"7" * 1100}',
        f'"n": 0.{"7" * 9000}',
        f'"deep": {"[" * 1100}{"]" * 1100}',
        f'"{"k" * 60_000}": 1',
    ]
    expected = [
        (f'[{"7" * 1100}]', ["not_object"], None),
        ("[" * 500_000 + "]" * 500_000, ["too_deep"], None),
    ]
    for reply in (
        f"{{{field}, {json.dumps(VALID_RESULT)[1:]}" for field in extra_fields
    ):
        expected += [
            (reply, [], VALID_RESULT),
            (reply.replace('"C"', "5"), ["recommended_instruments"], None),
        ]
        expected += [
            (text, ["not_json"], None)
            for text in (reply + ",", reply.replace("client_name", "rationale"))
        ]
    replies_df = spark.createDataFrame(
        [row[:1] for row in expected], "raw_response string"
    )
    assert_rows_equal(
        validate(replies_df).select("raw_response", "errors", "output"), expected
    )


def test_prompt_contains_full_normalized_row(spark):
    name = 'Zoë "Z" \\ /\n\x01🌿' + "x" * 50_000
    raw_df = spark.createDataFrame(
        [(2, name, " 45 yrs", None, "no", "x", None)], INTAKE_SHEET
    )
    prompt = with_prompt(raw_df).first().prompt
    profile = dict(zip(INTAKE_SHEET.names, (2, name, 45, None, False, True, False)))
    assert prompt == "Client Profile to Analyze:\n" + json.dumps(
        profile, separators=(",", ":"), ensure_ascii=False
    )
    assert (
        '"has_children":true' in with_prompt(raw_df, FlagReading.TRUTHY).first().prompt
    )


def test_system_message_lists_all_instruments_and_fields():
    assert all(name in SYSTEM_MESSAGE for name in (*INSTRUMENTS, *TRIAGE_RESULT.names))


@pytest.fixture
def sheet(spark):
    names = ["steady", "sloppy", "hopeless", "unreachable"]
    return spark.createDataFrame(
        [(n, name, *[None] * 5) for n, name in enumerate(names)], INTAKE_SHEET
    )


@pytest.fixture
def backend(tmp_path):
    """Return a ``ClientBackend`` whose mock client responds based on the lead's name and records each call in a file."""
    valid_reply = json.dumps(VALID_RESULT)

    def client(system_message: str, prompt: str) -> Completion:
        (tmp_path / f"{uuid.uuid4()}.call").write_text(
            json.dumps([system_message, prompt])
        )
        if "unreachable" in prompt:
            raise TimeoutError("no answer")
        is_invalid = "hopeless" in prompt or (
            "sloppy" in prompt and "oops" not in prompt
        )
        return Completion(
            "oops" if is_invalid else valid_reply, prompt_tokens=7, completion_tokens=3
        )

    return ClientBackend(client, tasks=2, threads=2)


def read_recorded_calls(folder) -> list[list[str]]:
    return [json.loads(file.read_text()) for file in folder.glob("*.call")]


@pytest.mark.parametrize("retries", [0, 1, 2])
def test_retries_only_failed_requests_and_reads_trigger_no_calls(
    spark, sheet, backend, tmp_path, retries
):
    results_df = triage_with_model(sheet, str(tmp_path / "out"), backend, retries)
    valid_fields = (True, *VALID_RESULT.values())
    failed_fields = (retries + 1, False, None, None, None, None)
    retried_fields = (2, *valid_fields) if retries else failed_fields
    for _ in range(2):
        assert_rows_equal(
            results_df,
            [
                (0, 0, 1, *valid_fields),
                (1, 1, *retried_fields),
                (2, 2, *failed_fields),
                (3, 3, *failed_fields),
            ],
        )
    assert len(read_recorded_calls(tmp_path)) == [4, 7, 9][retries]
    assert {system_message for system_message, _ in read_recorded_calls(tmp_path)} == {
        SYSTEM_MESSAGE
    }
    rejected_df = read_output(spark, f"{tmp_path}/out/rejected").where("item_id > 1")
    assert_rows_equal(
        rejected_df.select("raw_response", "error_message"),
        [("oops", None), (None, "TimeoutError: no answer")],
    )


def test_replayed_batch_reuses_calls_and_preserves_audit_trail(
    sheet, backend, tmp_path
):
    requests_df = with_prompt(
        sheet.where("name = 'sloppy'").withColumn("item_id", F.lit(9))
    )
    for _ in range(2):
        first, second = sorted(
            build_audit_trail(
                ModelCalls(backend, str(tmp_path / "calls")).ask(requests_df)
            ).collect()
        )
    assert len(read_recorded_calls(tmp_path)) == 2
    assert (
        first.input.name,
        first.raw_response,
        first.output,
        first.prompt_tokens,
    ) == ("sloppy", "oops", None, 7)
    assert all(part in second.prompt for part in (first.prompt, "oops", "not_json"))
    assert second.output.asDict() == VALID_RESULT


def test_access_denied_aborts_run_and_rerun_repeats_only_uncommitted_bucket(
    spark, backend, tmp_path
):
    def client(system_message: str, prompt: str) -> Completion:
        if (tmp_path / "expiring").exists() and len(
            list(tmp_path.glob("*.call"))
        ) >= 26:
            raise AccessDeniedError("the key has expired")
        return original_client(system_message, prompt)

    original_client = backend.client
    output_dir = str(tmp_path / "out")
    backend = replace(backend, client=client, tasks=1, threads=1, calls_per_commit=10)
    sheet_df = spark.createDataFrame(
        [(n, "steady", *[None] * 5) for n in range(40)], INTAKE_SHEET
    )
    triage_with_model(sheet_df.where("row_number = 0"), output_dir, backend)
    (tmp_path / "expiring").touch()
    with pytest.raises(Exception, match="the key has expired"):
        triage_with_model(sheet_df, output_dir, backend)
    assert read_output(spark, f"{output_dir}/results", "json").count() == 1

    (tmp_path / "expiring").unlink()
    assert (
        triage_with_model(sheet_df, output_dir, backend).where("is_valid").count() == 40
    )
    max_bucket_size = (
        sheet_df.groupBy(F.pmod(F.xxhash64("row_number"), 4))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert 41 <= len(read_recorded_calls(tmp_path)) < 41 + max_bucket_size


def test_validates_all_buckets_in_one_pass_and_sends_each_request_once(
    spark, backend, tmp_path, monkeypatch
):
    rows = [
        *((n, "steady") for n in range(8)),
        (3, "hopeless"),
        (3, "hopeless"),
        (None, "steady"),
    ]
    validate_calls = []
    requests_df = spark.createDataFrame(rows, "item_id long, prompt string")
    monkeypatch.setattr(
        "leadloom.inference.calls.validate",
        lambda df: validate_calls.append(df) or validate(df),
    )
    model_calls = ModelCalls(
        replace(backend, calls_per_commit=1), str(tmp_path / "calls")
    )
    for _ in range(2):
        calls_df = model_calls.send(requests_df).select(
            "item_id", "prompt", "attempt", "is_valid"
        )
        assert_rows_equal(
            calls_df,
            [(item_id, prompt, 1, prompt == "steady") for item_id, prompt in rows],
        )
    assert (len(validate_calls), len(read_recorded_calls(tmp_path))) == (1, len(rows))


def test_calls_run_concurrently_and_preserve_prompt_order():
    barrier = threading.Barrier(4, timeout=30)
    prompts = [str(n) for n in range(40)]

    def client(system_message: str, prompt: str) -> Completion:
        barrier.wait()
        return Completion(prompt)

    (batch,) = complete_batches(
        client, SYSTEM_MESSAGE, 4, iter([pa.record_batch([prompts], ["prompt"])])
    )
    assert batch["raw_response"].to_pylist() == prompts


def test_prompt_includes_extra_columns_regardless_of_name(
    spark, sheet, backend, tmp_path
):
    extended_df = sheet.where("name = 'steady'").withColumns(
        {"errors": F.lit("none"), "origin": F.lit("web")}
    )
    assert (
        triage_with_model(extended_df, str(tmp_path / "out"), backend).first().is_valid
    )
    assert read_recorded_calls(tmp_path)[0][1].endswith(
        ',"errors":"none","origin":"web"}'
    )


def test_cli_reports_missing_api_key(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        ",".join(INTAKE_SHEET.names) + "\n2,Ann,30,,,,\n"
    )
    model_args = [
        "--url",
        "https://model.invalid/chat",
        "--model",
        "m",
        "--key-variable",
        "KEY_THAT_IS_NOT_SET",
    ]
    with pytest.raises(SystemExit, match="KEY_THAT_IS_NOT_SET is not set"):
        main(
            [
                "triage-with-model",
                str(tmp_path / "sheet.csv"),
                str(tmp_path / "out"),
                *model_args,
            ]
        )
    assert not (tmp_path / "out/results").exists()


def test_new_review_messages_release_advice_without_new_model_calls(
    spark, backend, tmp_path
):
    now = datetime(2024, 7, 1)
    output_dir = str(tmp_path / "out")
    names = ["steady", "steady", "hopeless"]
    feed_df = spark.createDataFrame(
        [(n, n, now, name, "30", *[None] * 4) for n, name in enumerate(names)],
        INTAKE_FEED,
    )
    messages = [(n, n, "Kim", now, now, "Approved", None, None) for n in (0, 2)]
    gate_model_advice(
        feed_df, spark.createDataFrame(messages, REVIEW_MESSAGES), backend, output_dir
    )
    gates_df = read_output(spark, f"{output_dir}/results").select("item_id", "gate")
    assert_rows_equal(gates_df, [(0, "released"), (1, "pending"), (2, "invalid")])

    messages.append((3, 1, "Lou", now, now, "Same set", "Low", ["C", "B", "C", None]))
    gate_model_advice(
        feed_df, spark.createDataFrame(messages, REVIEW_MESSAGES), backend, output_dir
    )
    released_df = read_output(spark, f"{output_dir}/results").where("gate = 'released'")
    assert_rows_equal(
        released_df.select("status", "client_name", "rationale"),
        [("approved", "A", "D."), ("edited", "A", "D.")],
    )
    assert_rows_equal(
        read_output(spark, f"{output_dir}/edit_rates"),
        [("model", 2, 0, 0.0), ("rules", 2, 1, 0.5)],
    )
    assert len(read_recorded_calls(tmp_path)) == 4


def test_replay_backend_reads_log_once_across_batches_and_attempts(spark, odd_dir):
    backend = ReplayBackend(Tables(spark, odd_dir)["model_replies"])
    input_files = []
    for attempt in (1, 2):
        with temporary_tables(spark):
            completed_df = backend.complete(spark.range(5).toDF("item_id"), "", attempt)
        assert completed_df.count() == 5
        input_files.append(set(completed_df.inputFiles()))
    assert input_files[0] == input_files[1] and not any(
        "model_replies" in file for file in input_files[0]
    )


def test_repairs_logged_replies_with_live_model(spark, backend, tmp_path):
    log_df = spark.createDataFrame(
        [
            (1, 1, 1, json.dumps(VALID_RESULT)),
            (2, 2, 1, "{}"),
            (3, 3, 1, "hopeless"),
            (4, 4, 1, "unreachable"),
        ],
        "reply_id long, item_id long, attempt int, raw_response string",
    )
    repairs_df = repair_logged_replies(
        log_df, ModelCalls(backend, str(tmp_path / "calls"))
    )
    assert_rows_equal(
        repairs_df.select("item_id", "outcome"),
        [(2, "repaired"), (3, "still_invalid"), (4, "no_reply")],
    )
    assert len(read_recorded_calls(tmp_path)) == 3


def test_cli_requires_backend_and_supports_log_replay(spark, odd_dir, tmp_path, caplog):
    command = [
        "triage-with-model",
        f"{odd_dir}/intake_sweeps.parquet",
        str(tmp_path),
        "--format",
        "sweeps",
    ]
    with pytest.raises(SystemExit, match="--replay"):
        main(command)
    main([*command, "--replay", f"{odd_dir}/model_replies.parquet"])
    valid_count = (
        read_output(spark, f"{tmp_path}/results", "json")
        .where("output.urgency_flag IS NOT NULL")
        .count()
    )
    rejected_count = read_output(spark, f"{tmp_path}/rejected").count()
    assert (
        valid_count > 0
        and f"{valid_count} leads got a valid result and {rejected_count} were rejected"
        in caplog.text
    )


def make_mock_chat_client(statuses: list[int], sent_requests: list) -> ChatClient:
    """Build a client whose mock transport raises an HTTP error for each of ``statuses`` in order, then succeeds."""

    def transport(request, timeout):
        sent_requests.append(request)
        if statuses:
            raise HTTPError(request.full_url, statuses.pop(0), "refused", None, None)
        return b'{"choices": [{"message": {"content": "hi"}}], "usage": {"prompt_tokens": 5, "completion_tokens": 1}}'

    return ChatClient(
        "https://model.invalid/chat",
        "m",
        "MODEL_KEY",
        pauses_when_busy=(0, 0),
        transport=transport,
    )


def test_chat_client_retries_transient_http_errors(monkeypatch):
    monkeypatch.setenv("MODEL_KEY", "made-up-key")
    sent_requests = []
    assert make_mock_chat_client([429, 503], sent_requests)(
        "system", "prompt"
    ) == Completion("hi", None, 5, 1)
    assert sent_requests[-1].get_header("Authorization") == "Bearer made-up-key"
    assert [
        message["content"] for message in json.loads(sent_requests[-1].data)["messages"]
    ] == ["system", "prompt"]


def test_chat_client_sends_schema_retries_timeouts_and_parses_tool_call(monkeypatch):
    delays, request_bodies = [], []
    rate_limit_error = HTTPError("", 429, "busy", {"Retry-After": "30"}, None)
    failures = [TimeoutError(), URLError(ConnectionResetError()), rate_limit_error]

    def transport(request, timeout):
        request_bodies.append(json.loads(request.data))
        if failures:
            raise failures.pop(0)
        tool_call = {
            "type": "function",
            "function": {"name": "any", "arguments": json.dumps(VALID_RESULT)},
        }
        return json.dumps(
            {"choices": [{"message": {"content": "", "tool_calls": [tool_call]}}]}
        )

    monkeypatch.setattr("leadloom.inference.clients.time.sleep", delays.append)
    client = ChatClient("https://model.invalid/chat", "m", transport=transport)
    assert client("system", "prompt") == Completion(json.dumps(VALID_RESULT))
    (function,) = [tool["function"] for tool in request_bodies[0]["tools"]]
    assert (function["parameters"], function["name"]) == (
        REPLY_SCHEMA,
        request_bodies[0]["tool_choice"]["function"]["name"],
    )
    assert 0.5 <= delays[0] <= 1.5 and 2 <= delays[1] <= 6 and delays[2] > 30


@pytest.mark.parametrize(
    ("statuses", "error"),
    [
        ([401], AccessDeniedError),
        ([503, 403], AccessDeniedError),
        ([400], HTTPError),
        ([429, 429, 429], HTTPError),
    ],
)
def test_chat_client_raises_on_non_retryable_error_or_exhausted_retries(
    monkeypatch, statuses, error
):
    monkeypatch.setenv("MODEL_KEY", "made-up-key")
    sent_requests = []
    with pytest.raises(error):
        make_mock_chat_client(list(statuses), sent_requests)("system", "prompt")
    assert len(sent_requests) == len(statuses)


def test_legal_context_matches_brute_force_bm25(spark):
    rng = random.Random(0)
    # Build a synthetic corpus from random sequences of legal terms.
    vocabulary = "Will trust, BUSINESS succession guardianship probate court shall the of Testament".split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(12))) for _ in range(60)]
    texts += [*texts[:20], None]
    passages = [
        (n, rng.choice(["north", "south", None]), text) for n, text in enumerate(texts)
    ]
    profiles = [("70", "Single", "x", None, "x"), ("30", None, None, None, None)]
    leads_df = spark.createDataFrame(
        [
            (n, n, "Ann", *profiles[n % 2], jurisdiction)
            for n, jurisdiction in enumerate(["north", "north", "south", "east", None])
        ],
        f"item_id long, {INTAKE_SHEET.toDDL()}, jurisdiction string",
    )

    tokens = {n: re.findall(r"\w+", (text or "").lower()) for n, _, text in passages}
    mean_length = sum(map(len, tokens.values())) / len(tokens)

    def compute_bm25(passage_id: int, instruments: list[str]) -> float:
        score = 0.0
        for term in sorted(set(re.findall(r"\w+", " ".join(instruments).lower()))):
            doc_freq = sum(term in doc_tokens for doc_tokens in tokens.values())
            term_freq = tokens[passage_id].count(term)
            length_norm = 1.2 * (0.25 + 0.75 * len(tokens[passage_id]) / mean_length)
            score += (
                math.log1p((len(tokens) - doc_freq + 0.5) / (doc_freq + 0.5))
                * term_freq
                * 2.2
                / (term_freq + length_norm)
            )
        return score

    corpus_df = spark.createDataFrame(
        passages, "passage_id long, jurisdiction string, text string"
    )
    actual = {
        row.item_id: row for row in with_legal_context(leads_df, corpus_df).collect()
    }
    base_prompts = dict(with_prompt(leads_df).select("item_id", "prompt").collect())
    for lead in triage(leads_df).collect():
        candidate_ids = [
            n
            for n, jurisdiction, _ in passages
            if jurisdiction and jurisdiction == lead.jurisdiction
        ]
        top_ids = sorted(
            candidate_ids,
            key=lambda n: (-compute_bm25(n, lead.recommended_instruments), n),
        )[:3]
        context = (
            "\n".join(["\n\nRelevant law:", *(passages[n][2] for n in top_ids)])
            if top_ids
            else ""
        )
        assert (actual[lead.item_id].passage_ids, actual[lead.item_id].prompt) == (
            top_ids,
            base_prompts[lead.item_id] + context,
        )
