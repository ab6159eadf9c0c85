"""Column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate every reference."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums in log2(n) passes. Appending one sum at a time would copy the array n times."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        n_passes = F.length(F.bin(F.size(values) - 1))
        return F.aggregate(
            index_range(F.when(F.size(values) > 1, n_passes)), values, add_shifted
        )

    return let(numbers.cast("array<int>"), scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each result is a struct of ``start`` and ``end`` (0-based code point offsets, end exclusive) and the ``match`` text.
    """

    def with_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.zip_with(
            ends,
            matches,
            lambda end, match: F.struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("match"),
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_offsets)


def null_to_empty(text: Column | str) -> Column:
    """Replace a null ``text`` with the empty string."""
    return F.coalesce(text, F.lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Encode ``text`` as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")
