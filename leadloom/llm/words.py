"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

from leadloom.llm.ragged import RaggedArray

_SPACE = ord(" ")
_LOWER_CASE = bytes(range(256)).lower()

# Tables for bytes.translate. Each lowercases A-Z and maps word delimiters to spaces.
SPLIT_AT_WHITESPACE = bytes(_SPACE if 9 <= byte <= 13 else byte for byte in _LOWER_CASE)
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in _LOWER_CASE
)

_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Words longer than this are rare enough to be hashed individually.
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def odd_multipliers(seed: int, *shape: int) -> np.ndarray:
    """Generate pseudo-random odd 64-bit multipliers for permuting hashes. Deterministic across machines."""
    counters = np.arange(1, np.prod(shape) + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return (mix64(counters) | np.uint64(1)).reshape(shape)


def hash_words(texts: Sequence[bytes], translation_table: bytes) -> RaggedArray:
    """Return the 64-bit hashes of the words in each UTF-8 text, in order."""
    joined = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2].copy()
    lengths = boundaries[1::2] - boundaries[0::2]

    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = mix64(uint64_view[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip"))
    for offset in range(8, _LONG_WORD_BYTES, 8):
        indices = np.flatnonzero(lengths > offset)
        chunks = uint64_view[starts[indices] + offset] & _PREFIX_BYTE_MASKS.take(
            lengths[indices] - offset, mode="clip"
        )
        hashes[indices] = mix64(hashes[indices] + chunks)
    for word_idx in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            joined[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )

    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return RaggedArray(
        mix64(hashes + lengths.view(np.uint64)), np.searchsorted(starts, text_starts)
    )
