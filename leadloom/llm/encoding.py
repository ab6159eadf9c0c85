"""Encode texts as token ids with the ``tokenizers`` library, using a cache to tokenize each distinct word once."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from leadloom.llm.ragged import RaggedArray
from leadloom.llm.tasks import iter_chunks

ID_TYPE = np.dtype("<u4")
REMEMBERED_BYTES = 24 * 2**20
# Words are looked up in batches of this much text, since each lookup scans the entire cache.
BATCH_BYTES = 6 * 2**20

_WORDS_PER_TEXT = 100
_SPACE = 1
_BREAK = 2
_LETTER = 4
_MARK = 8
_VISIBLE = 16
# UTF-8 lead bytes of non-ASCII characters, excluding those that can start a whitespace character.
_VISIBLE_LEADS = set(range(0xC3, 0xF5)) - {0xE1, 0xE2, 0xE3}


def _byte_kind(byte: int) -> int:
    if chr(byte) in string.ascii_letters:
        return _LETTER | _VISIBLE
    if chr(byte) in string.digits + string.punctuation:
        return _MARK | _VISIBLE
    return {" ": _SPACE, "\n": _SPACE | _BREAK}.get(
        chr(byte), _VISIBLE if byte in _VISIBLE_LEADS else 0
    )


_BYTE_KINDS = bytes(map(_byte_kind, range(256)))


class Encoder:
    """Produces the same ids as tokenizing each text in full. Special token strings are treated as plain text."""

    def __init__(self, definition: str):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._works_by_word = _is_plain_byte_level(json.loads(definition))
        self._token_bytes = _token_lengths(self._tokenizer.get_vocab())
        self._id_type = np.min_scalar_type(len(self._token_bytes))
        self._forget()

    def encode(self, texts: Sequence[bytes], end_id: int) -> Iterator[np.ndarray]:
        """Yield each UTF-8 text's token ids followed by ``end_id``, in the smallest dtype that fits the vocabulary."""
        if not 0 <= end_id <= len(self._token_bytes):
            raise ValueError(
                f"The end id {end_id} is neither in the vocabulary nor the first one after it"
            )
        for batch in iter_chunks(texts, BATCH_BYTES, len):
            chunks = list(iter_chunks(batch, size=len))
            full_text_ids = (
                self._tokenize([text.decode() for text in chunk]) for chunk in chunks
            )
            for ids in self._by_word(chunks) if self._works_by_word else full_text_ids:
                yield from RaggedArray.from_lengths(
                    np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
                )

    def _by_word(self, chunks: list[list[bytes]]) -> Iterator[RaggedArray]:
        words, text_offsets = zip(*map(_split_into_words, chunks))
        words = pa.chunked_array(words).dictionary_encode().chunks
        ids_by_word = self._look_up(words[0].dictionary.cast(pa.large_string()))
        for chunk, offsets in zip(words, text_offsets):
            ids = ids_by_word.take(chunk.indices.to_numpy().astype(np.int64))
            yield RaggedArray(ids.values, ids.offsets[offsets])

    def _look_up(self, words: pa.Array) -> RaggedArray:
        if self._words.nbytes > REMEMBERED_BYTES:
            self._forget()
        query_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._ids = self._ids.extended(self._tokenize_words(words.take(misses)))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_indices)

    def _tokenize_words(self, words: pa.Array) -> RaggedArray:
        """Tokenize words in concatenated batches to amortize the per-call overhead.

        A word that starts with a space followed by a visible character never merges with the preceding text.
        """
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
        joined = words.buffers()[2].to_pybytes()[: offsets[-1]]
        kinds = np.frombuffer(joined.translate(_BYTE_KINDS) + bytes(2), np.uint8)
        can_concat = (kinds[offsets] & _SPACE > 0) & (kinds[offsets + 1] & _VISIBLE > 0)
        is_boundary = ~can_concat | (np.diff(offsets, append=0) <= 1)
        is_boundary[::_WORDS_PER_TEXT] = is_boundary[-1] = True
        ids = self._tokenize(
            [
                joined[start:end].decode()
                for start, end in pairwise(offsets[is_boundary].tolist())
            ]
        ).values
        return RaggedArray(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes.take(ids)), offsets, side="right"
            ),
        )

    def _tokenize(self, texts: list[str]) -> RaggedArray:
        ids = [
            encoding.ids
            for chunk in iter_chunks(texts, 2**14, len)
            for encoding in self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            )
        ]
        return RaggedArray.from_lengths(
            np.fromiter(chain.from_iterable(ids), self._id_type), list(map(len, ids))
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), self._tokenize([])


def _token_lengths(vocabulary: dict[str, int]) -> np.ndarray:
    """Return token lengths indexed by id. A byte-level vocabulary represents each byte as one character."""
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer splits only on the byte-level regex and its tokens reproduce the text exactly."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "unk_token",
                ),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(token["special"] for token in definition["added_tokens"])
    )


def _split_into_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all ``texts``, plus a trailing empty word, and the word offset where each text starts."""
    joined = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = _safe_split_offsets(joined)
    # Lookahead from a text's last byte reads into the next text, so it must not trigger a split before that byte.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    offsets = np.append(np.flatnonzero(is_boundary), len(joined)).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(joined)],
    )
    return words, np.searchsorted(offsets, text_offsets)


def _safe_split_offsets(data: bytes) -> np.ndarray:
    """Return a mask of the offsets where the byte-level regex always splits, regardless of context.

    Splits occur before a space or newline that directly precedes a visible character, after such a newline, and
    between an ASCII letter and a following digit or punctuation mark.
    """
    kinds = np.frombuffer(data.translate(_BYTE_KINDS), np.uint8)
    current, following = kinds[:-1], kinds[1:]
    before_visible = following & _VISIBLE > 0
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(current)] = (current & _SPACE > 0) & before_visible
    is_boundary[1 : len(current) + 1] |= (current & _BREAK > 0) & before_visible | (
        current & _LETTER > 0
    ) & (following & _MARK > 0)
    return is_boundary


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a ``tokenizer.json`` on this machine to the executors, for :func:`task_encoder`."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def task_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, reusing its word cache across tasks."""
    return Encoder(definition)
