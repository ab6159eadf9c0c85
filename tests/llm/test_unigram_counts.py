"""Test token counts against the tokenizers library's Unigram model."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from leadloom.llm import plans
from leadloom.llm.unigram_counts import (
    WORD_BOUNDARY_MARKER,
    UnigramCounter,
    UnigramVocabulary,
    count_tokens,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_random_strings,
    read_sample_rows,
)


def build_reference_tokenizer(vocabulary: UnigramVocabulary) -> Tokenizer:
    reserved_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((token, 0.0) for token in reserved_tokens), *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_file(
        plans.resolve_tokenizer_path(plans.PIECE_VOCABULARY)
    )


def compute_expected_counts(
    vocabulary: UnigramVocabulary, rows: list[tuple]
) -> list[tuple]:
    tokenizer = build_reference_tokenizer(vocabulary)
    return [
        (doc_id, len(text or ""), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_counts_match_reference_with_tied_scores(byte_fallback):
    texts = generate_random_strings(
        [*"aaabbbcé🌿  \n", WORD_BOUNDARY_MARKER], 300, longest=25
    )
    for seed in range(30):
        rng = random.Random(seed)
        pieces = {
            "".join(rng.choices(f"aabbcé{WORD_BOUNDARY_MARKER}", k=rng.randint(1, 4)))
            for _ in range(40)
        }
        scores = {
            piece: -float(len(piece) + rng.choice([0, 0, 0, 1, 30]))
            for piece in sorted(pieces)
        }
        vocabulary = UnigramVocabulary(scores, byte_fallback)
        counter, tokenizer = UnigramCounter(vocabulary), build_reference_tokenizer(
            vocabulary
        )
        assert [counter.count(text) for text in texts] == [
            len(tokenizer.encode(text)) for text in texts
        ]


def test_tie_break_prefers_longest_final_piece_over_fewer_pieces():
    scores = {
        WORD_BOUNDARY_MARKER: -1.0,
        "a": -1.0,
        "bc": -2.0,
        f"{WORD_BOUNDARY_MARKER}ab": -3.0,
        "c": -1.0,
    }
    assert UnigramCounter(UnigramVocabulary(scores)).count("abc") == 3


def test_vocabulary_loads_unigram_json_and_rejects_other_models(
    tmp_path, tokenizer_path
):
    vocabulary = UnigramVocabulary(
        {"a": -1.5, WORD_BOUNDARY_MARKER: -2.0}, byte_fallback=True
    )
    build_reference_tokenizer(vocabulary).save(str(tmp_path / "tokenizer.json"))
    assert UnigramVocabulary.from_file(str(tmp_path / "tokenizer.json")) == vocabulary
    with pytest.raises(ValueError, match="BPE"):
        UnigramVocabulary.from_file(tokenizer_path)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_handles_edge_case_and_empty_input(spark, vocabulary, rows):
    assert_rows_equal(
        count_tokens(documents(spark, rows), vocabulary),
        compute_expected_counts(vocabulary, rows),
    )


def test_counts_match_reference_on_sample_data(spark, sample_dir, vocabulary):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        plans.unigram_token_counts(spark, sample_dir),
        compute_expected_counts(vocabulary, rows),
    )
