"""CGK embedding of edit distance into Hamming distance, with bit-sampling locality-sensitive hash (LSH) keys.

A random walk scans a sequence from the start. At each step it emits the current symbol, then advances or stays based on
a hash of the step and that symbol (Chakraborty, Goldenberg and Koucký, 2016). Walks over two similar sequences
resynchronize after each edit, so their outputs differ in few positions. A key hashes a sample of the output positions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from leadloom.llm.words import mix64, odd_multipliers

KEYS_PER_WALK = 8
POSITIONS_PER_KEY = 3
MAX_WALKS = 512
TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class WindowHasher:
    """Computes ``walks * KEYS_PER_WALK`` LSH keys for each window of ``length`` symbols."""

    length: int
    walks: int

    def embed(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return CGK embeddings with shape (windows, walks, steps), zero-padded past the end of each window."""
        indices = starts[:, None] + np.arange(self.steps)
        in_bounds = indices < np.minimum(ends, starts + self.length)[:, None]
        windows = np.where(in_bounds, symbols.take(indices, mode="clip"), np.uint64(0))
        positions = np.repeat(
            np.arange(len(starts))[:, None] * self.steps, self.walks, axis=1
        )
        embeddings = np.empty((self.steps, len(starts), self.walks), np.uint64)
        for step, multipliers in enumerate(
            odd_multipliers(3, self.walks, self.steps).T
        ):
            embeddings[step] = windows.take(positions)
            positions += (embeddings[step] * multipliers).view(np.int64) < 0
        return embeddings.transpose(1, 2, 0)

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the LSH keys of each window, ordered by walk."""
        multipliers = odd_multipliers(4, self.walks, KEYS_PER_WALK, POSITIONS_PER_KEY)
        # Adjacent positions often hold the same symbol, so sample each position of a key from a separate segment.
        stride = self.steps // POSITIONS_PER_KEY
        positions = (mix64(multipliers) % np.uint64(stride)).astype(
            np.int64
        ) + stride * np.arange(POSITIONS_PER_KEY)
        samples = self.embed(symbols, starts, ends)[
            :, np.arange(self.walks)[:, None, None], positions
        ]
        return (samples * multipliers).sum(axis=3).reshape(len(starts), -1)

    @property
    def steps(self) -> int:
        """Number of steps per walk, set slightly below the average of two per symbol to limit zero padding."""
        return max(POSITIONS_PER_KEY, 7 * self.length // 4)


@cache
def hasher_for_recall(length: int, edits: int, recall: float) -> WindowHasher:
    """Search for the hasher with the fewest walks that reaches ``recall`` on copies with ``edits`` random edits.

    The known bounds on the embedding's distortion are too loose to be useful, so recall is measured as the fraction of
    synthetic pairs that share a key. This is conservative, since windows adjacent to the aligned one can also match.
    """
    rng = np.random.default_rng(0)
    originals = odd_multipliers(5, TRIAL_PAIRS, length + edits)
    copies = np.array(
        [
            _apply_random_edits(row.tolist(), length, edits, rng)[:length]
            for row in originals
        ],
        np.uint64,
    )
    starts = np.arange(TRIAL_PAIRS) * length
    symbols = np.concatenate([originals[:, :length].ravel(), copies.ravel()])

    walks = 1
    while True:
        hasher = WindowHasher(length, walks)
        original_keys, copy_keys = [
            hasher.keys(symbols, pos, pos + length)
            for pos in (starts, starts + copies.size)
        ]
        # Adding walks only adds keys, so pairs that already match need not be rechecked.
        starts = starts[~(original_keys == copy_keys).any(axis=1)]
        if len(starts) <= (1 - recall) * TRIAL_PAIRS:
            return hasher
        if walks >= MAX_WALKS:
            raise ValueError(
                f"A recall of {recall} is out of reach with {edits} edits in {length} words"
            )
        walks += max(1, walks // 4)


def _apply_random_edits(
    symbols: list[int], length: int, edits: int, rng: np.random.Generator
) -> list[int]:
    for pos in sorted(rng.choice(length, edits, replace=False), reverse=True):
        new_symbol = int(rng.integers(2**63)) * 2
        symbols[pos : pos + 1] = ([new_symbol], [], [symbols[pos], new_symbol])[
            rng.integers(3)
        ]
    return symbols


def min_substring_edit_distance(pattern: list[int], text: list[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text`` (Myers' bit-parallel algorithm)."""
    symbol_masks: dict[int, int] = {}
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
    return min_distance
