"""Join texts to a lookup table holding a subset of their keys, shuffling only the rows that may match.

If the lookup table is too large to broadcast, a blocked Bloom filter of its keys is broadcast instead. The filter is
a DataFrame: each key maps to one row (block) and one bit in each of its words (Putze, Sanders and Singler, 2007).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.operators.joins import lookup_join
from leadloom.operators.sizes import fits_broadcast
from leadloom.workspace import materialize

# This load gives a false positive rate of 1 in 200.
KEYS_PER_BLOCK = 40
# At 80 bytes per block, this caps the filter at 40 MB. The false positive rate rises beyond 20 million keys.
MAX_BLOCKS = 2**19

_WORDS = [f"_word_{i}" for i in range(8)]


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter over the ``key`` column, which must have the same type on the build and probe sides."""

    key: str
    n_blocks: int
    blocks: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
    ) -> KeyBloomFilter:
        """Build the filter from a materialized DataFrame."""
        n_blocks = min(df.count() // KEYS_PER_BLOCK + 1, max_blocks)
        block, bits = _block_and_bits(df[key], n_blocks)
        words = [F.bit_or(bit).alias(word) for word, bit in zip(_WORDS, bits)]
        return cls(
            key, n_blocks, materialize(df.groupBy(block.alias("_block")).agg(*words))
        )

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        block, bits = _block_and_bits(F.col(self.key), self.n_blocks)
        conditions = [
            block == F.col("_block"),
            *[F.col(word).bitwiseAND(bit) != 0 for word, bit in zip(_WORDS, bits)],
        ]
        blocks = F.broadcast(self.blocks)
        return df.join(blocks, conditions, "left_semi"), df.join(
            blocks, conditions, "left_anti"
        )


def _block_and_bits(key: Column, n_blocks: int) -> tuple[Column, list[Column]]:
    """Return a key's block index and its bit mask for each word."""
    bit_hash = F.xxhash64(key, F.lit(1))
    bit_positions = [
        F.shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORDS))
    ]
    one = F.lit(1).cast("long")
    return F.pmod(F.xxhash64(key), n_blocks), [
        F.call_function("shiftleft", one, pos) for pos in bit_positions
    ]


def bloom_filtered_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Run :func:`lookup_join`, prefiltering with a Bloom filter if ``lookup_df`` is too large to broadcast.

    ``lookup_df`` must be materialized. ``how`` is left, inner, left_semi or left_anti.
    """
    if fits_broadcast(lookup_df, broadcast_bytes):
        return lookup_join(df, lookup_df, [key], how, broadcast_bytes)
    candidates_df, unmatched_df = KeyBloomFilter.of(lookup_df, key).divide(df)
    joined_df = lookup_join(candidates_df, lookup_df, [key], how, broadcast_bytes)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )
