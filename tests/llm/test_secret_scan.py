"""Test the secret scanner against a pure Python reference. All credentials here are synthetic."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from leadloom.llm import plans
from leadloom.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    peak_entropy,
    redact_secrets,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_no_python_udfs,
    documents,
    generate_random_strings,
    read_sample_rows,
    table,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
TEXT_FRAGMENTS = [
    *"token API_key PassWD ſecret AKIA Z9Z9Z9Z9 a1b2c3d4e5f6 ab".split(),
    "=",
    ": ",
    '"',
    " ",
    "🌿",
    "\n",
]


def find_pattern_spans(text: str | None, group: int = 0) -> list[tuple]:
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_random_string(seed: int, alphabet: str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_pattern_spans_match_python_reference(spark):
    rows = [
        *enumerate(generate_random_strings(TEXT_FRAGMENTS, 3000, longest=40)),
        (-9, "token=token = abcdefgh"),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows.append((-8, "é token=abcdef " * 5000))
    findings_df = find_secrets(documents(spark, rows), SecretScanner(classes=()))
    assert_rows_equal(
        findings_df, [(doc_id, find_pattern_spans(text)) for doc_id, text in rows]
    )
    value_spans_df = documents(spark, rows).select(
        "doc_id", SecretScanner(classes=()).spans(F.col("text"), with_leads=False)
    )
    assert_rows_equal(
        value_spans_df,
        [(doc_id, find_pattern_spans(text, group=1)) for doc_id, text in rows],
    )


def test_incremental_entropy_matches_per_window_recomputation(spark):
    def compute_entropy(window: str) -> float:
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    texts = [
        text
        for text in generate_random_strings(list("aaaabbcdef-"), 300, longest=40)
        if text
    ]
    expected = enumerate(
        max(
            (compute_entropy(text[i : i + 8]) for i in range(len(text) - 7)),
            default=None,
        )
        for text in texts
    )
    assert_rows_equal(
        documents(spark, enumerate(texts)).select(
            "doc_id", peak_entropy(F.col("text"), "abcdef-", 8)
        ),
        expected,
    )


def test_detects_high_entropy_strings_of_each_class_without_keyword(spark):
    alphabets = [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ]
    rows = [
        (n, f"🌿 see {generate_random_string(n, alphabets[n % 3], 40)}.")
        for n in range(300)
    ]
    findings = (
        find_secrets(documents(spark, rows))
        .select("doc_id", F.inline("spans"))
        .collect()
    )
    assert {(row.start, row.end) for row in findings} == {(6, 46)} and len(
        findings
    ) >= 294
    kinds = ["entropy_hex", "entropy_base32", "entropy_base64"]
    assert {(row.doc_id % 3, row.kind) for row in findings} >= set(enumerate(kinds))


def test_redacts_lowercase_alphanumeric_keys_without_keyword(spark):
    alphabet = string.ascii_lowercase + string.digits
    lengths = (20, 24, 32)
    rows = [
        (length, f"see {generate_random_string(n, alphabet, length)}.")
        for length in lengths
        for n in range(200)
    ]
    benign_rows = [
        (0, "see donaudampfschifffahrtskapitaen."),
        (0, "see quarterlybudgetreview2024."),
    ]
    redacted_rows = redact_secrets(documents(spark, rows + benign_rows)).collect()
    redaction_counts = Counter(
        row.doc_id for row in redacted_rows if row.text == "see [REDACTED]."
    )
    assert (
        set(redaction_counts) == set(lengths) and min(redaction_counts.values()) >= 192
    )


def test_sliding_window_detects_secret_in_low_entropy_padding(spark):
    rows = [
        (n, "A" * n + "Zq8Lm3Xv9Tb2Kd7Wc5Rh" + "A" * (600 - n))
        for n in range(0, 601, 5)
    ]
    assert_rows_equal(
        find_secrets(documents(spark, rows)),
        [(n, [("entropy_base64", 0, 620)]) for n, _ in rows],
    )


def test_allow_list_suppresses_entropy_findings_but_not_pattern_matches(spark):
    benign_texts = [
        "3f2b8c91-7d4e-4a65-b0c3-9e1f5a7d2c48",
        "the-quick-brown-fox-jumps-over-my-dog",
        "src/main/java17/QuickBrownFoxJumpsOverLazyDog",
        "Zq8Lm3Xv9Tb2Kd7Wc5EXAMPLE",
        f"sha256-{generate_random_string(2, string.ascii_letters + string.digits, 43)}",
    ]
    input_df = documents(spark, [*enumerate(benign_texts), (9, "password = example")])
    assert (
        find_secrets(input_df, SecretScanner(allow_list=()))
        .where("size(spans) > 0")
        .count()
        == 6
    )
    assert_rows_equal(
        find_secrets(input_df).where("size(spans) > 0"), [(9, [("assign", 0, 18)])]
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    key = generate_random_string(3, "0123456789abcdef", 40)
    cases = {
        f'\ufeff🌿 token = "x{key}y"\ufeff and {key}\ufeff': '\ufeff🌿 token = "[REDACTED]"\ufeff and [REDACTED]\ufeff',
        key: "[REDACTED]",
        "secret:abcdef " * 5000: "secret:[REDACTED] " * 5000,
    }
    rows = [(0, text, -1) for text in cases] + [
        (*row, -1) for row in EDGE_CASE_DOCUMENTS
    ]
    input_df = table(spark, rows, "doc_id long, text string, n_chars long")
    redacted_df = redact_secrets(input_df)
    assert redacted_df.dtypes == input_df.dtypes
    expected = [(0, text, len(text)) for text in cases.values()] + rows[len(cases) :]
    assert_rows_equal(
        redacted_df.where("row = 'mine' AND redacted = 'mine'").select(
            "doc_id", "text", "n_chars"
        ),
        expected,
    )
    assert find_secrets(redacted_df).where("size(spans) > 0").isEmpty()


def test_handles_empty_input(spark):
    assert (
        find_secrets(documents(spark, [])).isEmpty()
        and redact_secrets(documents(spark, [])).isEmpty()
    )


def test_secret_report_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans = find_pattern_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                bool(spans),
            )
        )
    report_df = plans.secret_report(spark, sample_dir)
    assert_no_python_udfs(report_df)
    assert_rows_equal(report_df.withColumn("spans", F.col("spans") != ""), expected)
