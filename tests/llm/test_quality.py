"""Test quality signals against a Python reference and the label model against ground truth.

The low-quality documents are synthetic.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from leadloom.llm import plans
from leadloom.llm.quality import LabelModel, assess_quality, drop_low_quality
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_no_python_udfs,
    documents,
    generate_random_strings,
    generate_prose,
    read_sample_rows,
    generate_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_counts(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_counts_match_python_reference(spark):
    fragments = [
        "a ",
        "b ",
        "A ",
        "a\n",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\x1c",
        "#",
        "<|",
        "🌿",
        "c d e ",
    ]
    rows = [
        *enumerate(generate_random_strings(fragments, 600, longest=150)),
        *EDGE_CASE_DOCUMENTS,
    ]
    assessed = assess_quality(documents(spark, rows))
    assert_rows_equal(
        assessed.select(*BASE_COLUMNS), [compute_base_counts(*row) for row in rows]
    )
    assert assessed.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_label_model_recovers_true_rule_accuracies():
    rng = random.Random(0)
    accuracies = (0.95, 0.85, 0.7, 0.6, 0.5)
    vote_counts = Counter()
    for _ in range(40_000):
        label = 1 if rng.random() < 0.7 else -1
        vote_counts[
            tuple(
                (rng.random() < 0.8) * (label if rng.random() < p else -label)
                for p in accuracies
            )
        ] += 1
    model = LabelModel.fit(vote_counts, len(accuracies))
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )
    # One high-accuracy rule outweighs two low-accuracy rules.
    assert model.log_odds((-1, 0, 1, 1, 0)) < 0


def test_drops_low_quality_text_and_keeps_prose_despite_negative_vote(spark):
    low_quality_texts = [
        " | ".join(generate_words("menu", 100)),
        " ".join(f"{word}###" for word in generate_words("spam", 100)),
        " ".join(f"{word.upper()}!!" for word in generate_words("shouting", 100)),
        "\n".join(f"{n * 7919} {n * 104729}" for n in range(60)),
    ]
    unterminated_text = (
        generate_prose("unended", 300).replace(".\n", "\n").removesuffix(".")
    )
    valid_rows = [
        (500, unterminated_text),
        *((n, generate_prose(n, 100)) for n in range(100, 160)),
        *EDGE_CASE_DOCUMENTS[6:12],
    ]
    docs = documents(
        spark, [*enumerate(low_quality_texts), *EDGE_CASE_DOCUMENTS[:6], *valid_rows]
    )
    assert assess_quality(docs).where("doc_id = 500").first().votes.line_ends == -1
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert_rows_equal(
        filtered.where("kept = 'mine' AND row = 'mine'").select("doc_id", "text"),
        valid_rows,
    )


@pytest.mark.parametrize("count", [0, 1, 50])
def test_keeps_all_rows_of_clean_corpus(spark, count):
    assert (
        drop_low_quality(
            documents(spark, [(n, generate_prose(n, 60 + n)) for n in range(count)])
        ).count()
        == count
    )


def test_sample_predictions_match_held_out_labels(spark, sample_dir):
    report = plans.quality_report(spark, sample_dir)
    assert_no_python_udfs(report)
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        report.select(*BASE_COLUMNS), [compute_base_counts(*row) for row in rows]
    )
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    predictions = report.where("NOT base_failed").collect()
    is_correct = [
        row.kept == labels[row.doc_id] for row in predictions if row.doc_id in labels
    ]
    assert len(is_correct) > 100 and sum(is_correct) >= 0.99 * len(is_correct)
