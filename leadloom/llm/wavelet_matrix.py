"""Store a shard of token ids as a compressed wavelet matrix that can be queried without full decompression.

Token ids are mapped to their frequency rank, and the ranks are stored as bit planes, most significant bit first.
After each plane, positions are stably sorted by that plane's bit. Frequent ids have small ranks, so the
upper planes are mostly zeros and compress well. Planes are compressed in blocks, and a directory stores the number of
set bits before each block, so a rank or select query reads one block per plane.

File layout (little-endian)::

    magic, token count, distinct id count, document count                    4 x 8 bytes
    distinct token ids, by descending frequency                              uint32 each
    document ids, null flags and token end offsets                           int64, bool and int64 arrays
    per plane, the set-bit count before each block, then the total           int64 each
    block start offsets, then the end offset of the last block               int64 each
    compressed blocks, in plane order                                        Zstandard frames
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard

from leadloom.llm.encoding import ID_TYPE
from leadloom.llm.ragged import RaggedArray

MAGIC = b"WAVELET1"
BLOCK_BITS = 2**15

_HEADER = struct.Struct("<8sQQQ")


def _shape(n_tokens: int, n_ids: int) -> tuple[int, int]:
    """Return the number of bit planes and the number of blocks per plane."""
    return max(n_ids - 1, 1).bit_length(), -(-n_tokens // BLOCK_BITS)


def write_shard(
    file: pa.NativeFile, doc_ids: Sequence[int | None], documents: RaggedArray
) -> None:
    """Write the token ids of ``documents`` as a shard. Requires at least one token."""
    frequencies = np.bincount(documents.values)
    alphabet = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    token_to_rank = np.zeros(len(frequencies), np.min_scalar_type(len(alphabet)))
    token_to_rank[alphabet] = np.arange(len(alphabet))
    ranks = token_to_rank.take(documents.values)

    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    cumulative_ones, frames = [], []
    for bit in reversed(range(_shape(len(ranks), len(alphabet))[0])):
        plane = ranks & (1 << bit) != 0
        blocks = [
            plane[start : start + BLOCK_BITS]
            for start in range(0, len(plane), BLOCK_BITS)
        ]
        cumulative_ones.append(np.cumsum([0, *map(np.count_nonzero, blocks)]))
        frames += [compressor.compress(np.packbits(block)) for block in blocks]
        ranks = np.concatenate(
            [ranks.take(np.flatnonzero(~plane)), ranks.take(np.flatnonzero(plane))]
        )

    file.write(_HEADER.pack(MAGIC, len(ranks), len(alphabet), len(doc_ids)))
    for values, dtype in (
        (alphabet, ID_TYPE),
        ([doc_id or 0 for doc_id in doc_ids], "<i8"),
        ([doc_id is None for doc_id in doc_ids], "?"),
        (documents.offsets[1:], "<i8"),
        (cumulative_ones, "<i8"),
        (np.cumsum([0, *map(len, frames)]), "<i8"),
    ):
        file.write(np.asarray(values, dtype).tobytes())
    file.write(b"".join(frames))


class WaveletShard:
    """A shard reader that loads the directories up front and reads blocks on demand."""

    def __init__(self, file: pa.NativeFile):
        header = file.read(_HEADER.size)
        if len(header) < _HEADER.size or not header.startswith(MAGIC):
            raise ValueError("The file is not a token shard")
        _, self.n_tokens, n_ids, n_documents = _HEADER.unpack(header)
        self._planes, self._blocks = _shape(self.n_tokens, n_ids)

        def read_array(count: int, dtype) -> np.ndarray:
            return np.frombuffer(
                file.read(count * np.dtype(dtype).itemsize), dtype, count
            )

        self._alphabet = read_array(n_ids, ID_TYPE)
        doc_ids = read_array(n_documents, "<i8")
        null_mask = read_array(n_documents, "?")
        self.doc_ids = [
            None if is_null else doc_id
            for doc_id, is_null in zip(doc_ids.tolist(), null_mask)
        ]
        self.doc_offsets = np.append(0, read_array(n_documents, "<i8"))
        self._ones = read_array(self._planes * (self._blocks + 1), "<i8").reshape(
            self._planes, -1
        )
        frame_offsets = read_array(self._planes * self._blocks + 1, "<i8")
        self._frames = frame_offsets + file.tell()
        self._zeros = self.n_tokens - self._ones[:, -1]
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``."""
        if (
            len(positions)
            and not 0 <= positions.min() <= positions.max() < self.n_tokens
        ):
            raise IndexError("A position lies outside the shard")
        ranks = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            ones_before, ones_through = np.split(
                self._ones_before(plane, np.concatenate([positions, positions + 1])), 2
            )
            ranks = 2 * ranks + (ones_through - ones_before)
            positions = np.where(
                ones_through > ones_before,
                self._zeros[plane] + ones_before,
                positions - ones_before,
            )
        return self._alphabet[ranks]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, end)``."""
        lo, hi = self._sorted_range(token, start, self.n_tokens if end is None else end)
        return max(int(hi - lo), 0)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        return self._trace_back(
            token, np.arange(*self._sorted_range(token, 0, self.n_tokens))
        )

    def select(self, token: int, nth: int) -> int:
        """Return the position of the ``nth`` (zero-based) occurrence of ``token``."""
        lo, hi = self._sorted_range(token, 0, self.n_tokens)
        if not 0 <= nth < hi - lo:
            raise IndexError(f"Token {token} occurs {hi - lo} times")
        return int(self._trace_back(token, np.array([lo + nth]))[0])

    def documents(self) -> RaggedArray:
        """Decode all token ids, grouped by document. Inverting the sorts in reverse plane order avoids rank queries."""
        ranks = np.zeros(self.n_tokens, np.min_scalar_type(len(self._alphabet)))
        for bit, plane in enumerate(reversed(range(self._planes))):
            bits = np.concatenate(
                [self._block(plane, block) for block in range(self._blocks)]
            )
            zeros, ones = np.split(ranks, [self._zeros[plane]])
            ranks = np.empty_like(ranks)
            ranks[np.flatnonzero(~bits)], ranks[np.flatnonzero(bits)] = zeros, ones | (
                1 << bit
            )
        return RaggedArray(self._alphabet.take(ranks), self.doc_offsets)

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {token: rank for rank, token in enumerate(self._alphabet.tolist())}

    def _bits_of(self, token: int) -> list[int]:
        return [
            self._rank_of[token] >> bit & 1 for bit in reversed(range(self._planes))
        ]

    def _sorted_range(self, token: int, start: int, end: int) -> np.ndarray:
        """Map the occurrences of ``token`` in ``[start, end)`` to their contiguous range in the final sort order."""
        if token not in self._rank_of:
            return np.zeros(2, np.int64)
        bounds = np.clip([start, end], 0, self.n_tokens)
        for plane, bit in enumerate(self._bits_of(token)):
            ones_before = self._ones_before(plane, bounds)
            bounds = self._zeros[plane] + ones_before if bit else bounds - ones_before
        return bounds

    def _trace_back(self, token: int, positions: np.ndarray) -> np.ndarray:
        if len(positions):
            for plane, bit in reversed(list(enumerate(self._bits_of(token)))):
                positions = self._nth_bits(
                    plane, bit, positions - bit * self._zeros[plane]
                )
        return positions

    def _ones_before(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Rank query: count the set bits in ``plane`` before each position."""

        def rank_in_block(block: int, queries: np.ndarray) -> np.ndarray:
            set_bit_offsets = np.flatnonzero(self._block(plane, block))
            return self._ones[plane, block] + np.searchsorted(
                set_bit_offsets, queries - block * BLOCK_BITS
            )

        return _query_by_block(
            np.minimum(positions // BLOCK_BITS, self._blocks - 1),
            positions,
            rank_in_block,
        )

    def _nth_bits(self, plane: int, bit: int, ordinals: np.ndarray) -> np.ndarray:
        """Select query: locate the nth (zero-based) occurrence of ``bit`` in ``plane`` for each n in ``ordinals``."""
        cumulative_ones = self._ones[plane, :-1]
        prefix_counts = (
            cumulative_ones
            if bit
            else np.arange(self._blocks) * BLOCK_BITS - cumulative_ones
        )

        def select_in_block(block: int, queries: np.ndarray) -> np.ndarray:
            return (
                block * BLOCK_BITS
                + np.flatnonzero(self._block(plane, block) == bit)[
                    queries - prefix_counts[block]
                ]
            )

        return _query_by_block(
            np.searchsorted(prefix_counts, ordinals, side="right") - 1,
            ordinals,
            select_in_block,
        )

    def _block(self, plane: int, block: int) -> np.ndarray:
        start, end = self._frames[plane * self._blocks + block :][:2].tolist()
        packed = np.frombuffer(
            self._decompressor.decompress(self._file.read_at(end - start, start)),
            np.uint8,
        )
        return np.unpackbits(
            packed, count=min(BLOCK_BITS, self.n_tokens - block * BLOCK_BITS)
        ).view(bool)


def _query_by_block(
    blocks: np.ndarray, queries: np.ndarray, query_func: Callable
) -> np.ndarray:
    """Batch queries by block so that each block is decompressed only once."""
    results = np.empty(len(queries), np.int64)
    order = np.argsort(blocks, kind="stable")
    for indices in (
        np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1)
        if len(order)
        else ()
    ):
        results[indices] = query_func(int(blocks[indices[0]]), queries[indices])
    return results
