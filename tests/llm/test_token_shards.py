"""Test token shards against the reference tokenizer and plain arrays."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from leadloom.llm import encoding, plans
from leadloom.llm.ragged import RaggedArray
from leadloom.llm.token_shards import TokenShards, write_token_shards
from leadloom.llm.wavelet_matrix import BLOCK_BITS, WaveletShard, write_shard
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_random_strings,
    generate_prose,
    read_sample_rows,
)

EDGE_CASE_CHARS = [
    *" " * 4,
    *"\n\n\t\r\x0b\x1c\x00'.,!1é漢🌿\x85\xa0\u2003\u2028\u3000",
]
EDGE_CASE_CHARS += ["the", "'s", "'ll", "A", "<|endoftext|>"]


def serialize_tokens(tokens: np.ndarray) -> bytes:
    sink = pa.BufferOutputStream()
    write_shard(sink, [7, None], RaggedArray.from_lengths(tokens, [len(tokens) - 1, 1]))
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize("name", [plans.BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 50_000)
    tokenizer_json = Path(plans.resolve_tokenizer_path(name)).read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = encoding.Encoder(tokenizer_json)
    tokenizer.encode_special_tokens = True
    texts = generate_random_strings(EDGE_CASE_CHARS, 20_000)
    for start in range(0, len(texts), 1000):
        batch = texts[start : start + 1000]
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 9] for text in batch
        ]
        assert [
            ids.tolist() for ids in encoder.encode([text.encode() for text in batch], 9)
        ] == expected


@pytest.mark.parametrize(
    ("size", "n_ids"),
    [
        (1, 1),
        (BLOCK_BITS, 2),
        (5000, 256),
        (3 * BLOCK_BITS + 5, 257),
        (400_000, 90_000),
    ],
)
def test_wavelet_matrix_queries_match_numpy(size, n_ids):
    rng = np.random.default_rng(0)
    tokens = (rng.integers(n_ids, size=size) * 3).astype("<u4")
    shard = WaveletShard(pa.BufferReader(serialize_tokens(tokens)))
    assert shard.doc_ids == [7, None] and np.array_equal(
        shard.documents().values, tokens
    )
    positions = np.append(rng.integers(size, size=200), [0, size - 1])
    assert np.array_equal(shard.access(positions), tokens[positions])
    for token in [*tokens[positions[-6:]].tolist(), 1]:
        start, end = sorted(rng.integers(size + 1, size=2).tolist())
        match_indices = np.flatnonzero(tokens == token)
        assert (shard.count(token), shard.count(token, start, end)) == (
            len(match_indices),
            (tokens[start:end] == token).sum(),
        )
        assert np.array_equal(shard.occurrences(token), match_indices)
        assert all(
            shard.select(token, rank) == match_indices[rank]
            for rank in range(len(match_indices))[-2:]
        )
        with pytest.raises(IndexError):
            shard.select(token, len(match_indices))
    with pytest.raises(IndexError):
        shard.access(np.array([size]))


def test_shard_is_smaller_than_16_bit_ids_and_count_avoids_full_scan():
    class CountingReader(pa.BufferReader):
        fetched = 0

        def read_at(self, length, offset):
            self.fetched += length
            return super().read_at(length, offset)

    tokens = (np.random.default_rng(0).zipf(1.3, 2_000_000) % 50_000).astype("<u4")
    reader = CountingReader(serialize_tokens(tokens))
    assert (
        WaveletShard(reader).count(5, 1000, 1_500_000)
        == (tokens[1000:1_500_000] == 5).sum()
    )
    assert 20 * reader.fetched < reader.size() < 1.2 * len(tokens)
    with pytest.raises(ValueError, match="not a token shard"):
        WaveletShard(pa.BufferReader(b"something else"))


def test_edge_case_documents_are_stored_in_order_and_queryable(
    spark, tmp_path, tokenizer_path, plain_ids
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n, generate_prose(n, 50)) for n in range(200, 0, -1)),
    ]
    write_token_shards(
        documents(spark, rows), str(tmp_path), tokenizer_path, 0, shard_tokens=2000
    )
    shards = TokenShards.open(spark, str(tmp_path))
    stored_rows = shards.documents().orderBy("start").collect()
    ids_per_doc = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    assert_rows_equal(
        zip([row.doc_id for row in stored_rows], ids_per_doc),
        [(doc_id, [*plain_ids(text), 0]) for doc_id, text in rows],
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda n: (n is None, n or 0)
    )
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *map(len, ids_per_doc[:-1])]
    ).tolist()

    token_stream = [token for ids in ids_per_doc for token in ids]
    assert shards.manifest.count() > 16
    range_bytes = b"".join(
        row.ids for row in sorted(shards.between(1500, 9000).collect())
    )
    assert np.frombuffer(range_bytes, "<u4").tolist() == token_stream[1500:9000]
    assert_rows_equal(
        shards.counts([0, 13, 50_000]),
        [(token, token_stream.count(token)) for token in (0, 13, 50_000)],
    )
    period_occurrences = [
        (row.start + i, row.doc_id, i)
        for row, ids in zip(stored_rows, ids_per_doc)
        for i in range(len(ids))
        if ids[i] == 13
    ]
    assert_rows_equal(shards.occurrences(13), period_occurrences)


def test_handles_empty_input(spark, tmp_path, tokenizer_path):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path), tokenizer_path, 0)
        .documents()
        .isEmpty()
    )


def test_stored_token_ids_match_reference_on_sample_data(spark, sample_dir, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*plain_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(plans.stored_token_ids(spark, sample_dir), expected)
