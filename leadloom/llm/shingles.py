"""Word shingle sets, MinHash signatures, and pairwise comparison of bounded groups within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from leadloom.llm.words import SPLIT_AT_WHITESPACE, hash_words, mix64, odd_multipliers

SIGNATURE_TOKENS = 128
# A signature stores the first byte of each token (enough to count matches), followed by this many more bytes per token.
MORE_TOKEN_BYTES = 3

_PERMUTATIONS = odd_multipliers(1, SIGNATURE_TOKENS, 1)
# Shingles are processed in batches of this size to bound memory usage on long texts.
_STRIDE = 1024
# Well below 2 ** 24, the limit for exact integer counts in float32.
_SHINGLES_AT_ONCE = 2**20


def shingle_sets(texts: Sequence[bytes], shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    A shorter text produces a single shingle of all its words, and a text with no words produces none.
    """
    weights = odd_multipliers(2, shingle_size)
    for word_hashes in hash_words(texts, SPLIT_AT_WHITESPACE):
        n_shingles = max(len(word_hashes) - shingle_size + 1, min(len(word_hashes), 1))
        shingles = np.zeros(n_shingles, np.uint64)
        for offset, weight in enumerate(weights[: len(word_hashes)]):
            shingles += word_hashes[offset : offset + n_shingles] * weight
        shingles = np.sort(mix64(shingles))
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def signature(shingles: np.ndarray) -> bytes:
    """Compute a MinHash signature with one token per permutation. The token match rate estimates Jaccard similarity."""
    offsets = range(0, len(shingles), _STRIDE)
    min_hashes = np.minimum.reduce(
        [(_PERMUTATIONS * shingles[i : i + _STRIDE]).min(axis=1) for i in offsets]
    )
    tokens = (
        mix64(min_hashes).astype("<u8").view(np.uint8).reshape(SIGNATURE_TOKENS, -1)
    )
    return tokens[:, 0].tobytes() + tokens[:, 1 : 1 + MORE_TOKEN_BYTES].tobytes()


def pairwise_agreement_counts(first_bytes: Sequence[bytes]) -> np.ndarray:
    """Return an upper bound on the matching tokens for each pair of signatures, using each token's first byte."""
    tokens = np.frombuffer(b"".join(first_bytes), np.uint8).reshape(
        -1, SIGNATURE_TOKENS
    )
    rows = [
        (tokens[i : i + 16, None] == tokens).sum(axis=2, dtype=np.uint8)
        for i in range(0, len(tokens), 16)
    ]
    return np.concatenate(rows)


def pairwise_similarity_mask(
    sets: Sequence[np.ndarray], threshold: float
) -> np.ndarray:
    """Return a boolean matrix of set pairs with Jaccard similarity >= ``threshold``. Empty sets never match."""
    sizes = np.array([len(shingles) for shingles in sets])
    # Hashes are uniformly distributed, so splitting by hash range bounds the chunk size even for very long texts.
    n_chunks = int(sizes.sum()) // _SHINGLES_AT_ONCE + 1
    bounds = np.arange(1, n_chunks, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // n_chunks
    )
    overlaps = sum(
        map(
            _pairwise_intersection_sizes,
            zip(*[np.split(s, np.searchsorted(s, bounds)) for s in sets]),
        )
    )
    np.fill_diagonal(overlaps, sizes)
    cutoff = Fraction(threshold).limit_denominator(10_000)
    return (overlaps > 0) & (
        overlaps * cutoff.denominator
        >= (sizes[:, None] + sizes - overlaps) * cutoff.numerator
    )


def _pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute intersection sizes as the incidence matrix times its transpose. Only off-diagonal entries are valid."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_duplicate = np.diff(shingles[order]) == 0
    is_shared = np.append(is_duplicate, False) | np.append(False, is_duplicate)
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order][
        is_shared[: len(order)]
    ]
    shingle_indices = np.cumsum(np.append(True, ~is_duplicate)[is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)), np.float32)
    bounds = np.flatnonzero(np.diff(shingle_indices // _STRIDE)) + 1
    for rows, columns in zip(
        np.split(set_indices, bounds), np.split(shingle_indices % _STRIDE, bounds)
    ):
        incidence = np.zeros((len(sets), columns.max(initial=0) + 1), np.float32)
        incidence[rows, columns] = 1
        overlaps += incidence @ incidence.T
    return overlaps.astype(np.int64)


def component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = (adjacency & ~np.eye(len(adjacency), dtype=bool)).any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
