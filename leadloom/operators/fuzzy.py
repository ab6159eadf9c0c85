"""Find the exact nearest reference name within a small edit distance, without comparing all pairs.

Each reference name is split into ``max_distance + 1`` segments. Any name within that distance must contain one
of the segments unchanged at nearly the same position (the pigeonhole filter of Li et al., "Pass-Join", VLDB 2012),
so only names that share a segment are compared.

A common segment such as "holdings" can still produce an oversized bucket. In that case the shared segment is
removed from every name in the bucket, which preserves the distance bound, and the remainder is segmented again
until all buckets are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.operators.joins import lookup_join
from leadloom.operators.relational import first_per_key, union_all
from leadloom.workspace import materialize, materialize_with_metrics

# Buckets with more candidate pairs than this are split instead of compared pairwise.
PAIRS_PER_BUCKET = 50_000


def find_nearest_names(
    queries: DataFrame,
    references: DataFrame,
    max_distance: int = 2,
    pairs_per_bucket: int = PAIRS_PER_BUCKET,
) -> DataFrame:
    """Return the ``nearest`` reference name and its Levenshtein ``distance`` for each query ``name`` with a match.

    Both inputs have a ``name`` and a non-null ``text`` used for comparison. Ties are broken by the smallest name.
    """
    length = F.length("text")
    entries = references.groupBy("text").agg(F.min("name").alias("name"))
    length_range = F.sequence(
        F.greatest(length - max_distance, F.lit(0)), length + max_distance
    )
    # `width` is the remaining length of the reference names in the bucket, and `rest` is this row's own
    # remaining text.
    members = union_all(
        [
            entries.select(
                "name", "text", F.lit(True).alias("is_listed"), length.alias("width")
            ),
            queries.select(
                "name",
                "text",
                F.lit(False).alias("is_listed"),
                F.explode(length_range).alias("width"),
            ),
        ]
    ).withColumns({"rest": F.col("text"), "bucket": F.xxhash64("width")})

    matches = []
    while True:
        members = materialize(_split_buckets(members, max_distance))
        oversized, metrics = materialize_with_metrics(
            _find_oversized_buckets(members, pairs_per_bucket), buckets=F.count("*")
        )
        matches.append(
            _compare_within_buckets(
                lookup_join(members, oversized, ["bucket"], "left_anti"), max_distance
            )
        )
        if not metrics["buckets"]:
            return first_per_key(union_all(matches), ["name"], ["distance", "nearest"])
        members = lookup_join(members, oversized, ["bucket"], "inner")
        matches.append(
            _filter_by_edit_distance(members.where(~F.col("splittable")), max_distance)
        )
        members = members.where("splittable")


def _split_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    """Assign each member to one sub-bucket per segment that it may share with the other side of the join."""
    num_segments = max_distance + 1
    width = F.col("width")
    remainder = F.col("rest")
    shift = F.col("shift")
    # A segment offset by `shift` from its position in the reference name requires that many edits before it.
    # The remaining length difference requires edits after it.
    length_diff = F.length(remainder) - width
    slack = F.when(F.col("is_listed"), 0).otherwise(
        F.floor((max_distance - F.abs(length_diff)) / 2).cast("int")
    )
    shifts = F.sequence(
        F.least(length_diff, F.lit(0)) - slack,
        F.greatest(length_diff, F.lit(0)) + slack,
    )

    def get_boundary(segment: Column) -> Column:
        return F.floor(width * segment / num_segments).cast("int") + shift

    segments = (
        members.withColumn("shift", F.explode(shifts))
        .withColumn("segment", F.explode(F.lit(list(range(num_segments)))))
        .withColumns(
            {
                "start": get_boundary(F.col("segment")),
                "end": get_boundary(F.col("segment") + 1),
            }
        )
    )
    start, end = F.col("start"), F.col("end")
    return segments.where((start >= 0) & (end <= F.length(remainder))).select(
        "name",
        "text",
        "is_listed",
        F.xxhash64("bucket", "segment", remainder.substr(start + 1, end - start)).alias(
            "bucket"
        ),
        F.concat(F.left(remainder, start), F.substr(remainder, end + 1)).alias("rest"),
        (width - (end - start)).alias("width"),
        (end > start).alias("narrowed"),
    )


def _find_oversized_buckets(members: DataFrame, pairs_per_bucket: int) -> DataFrame:
    """Return the buckets with too many pairs, each with a ``splittable`` flag and its tie-breaking reference name.

    Splitting does not help if a bucket has a single reference name or came from an empty segment. The latter
    occurs when the remaining text is short enough to be edited entirely. Names that share one of its characters
    also share another bucket, and all others are equidistant, so the smallest reference name can represent them.
    """
    is_reference = F.col("is_listed")
    buckets = members.groupBy("bucket", "narrowed").agg(
        F.count_if(is_reference).alias("listed"),
        F.count_if(~is_reference).alias("wanted"),
        F.min(F.when(is_reference, F.struct("name", "text"))).alias("entry"),
    )
    reference_count = F.col("listed")
    query_count = F.col("wanted")
    # A large bucket with one empty side has no pairs, but is still excluded from the join.
    join_cost = F.greatest(
        reference_count.cast("double") * query_count, reference_count, query_count
    )
    splittable = F.col("narrowed") & (reference_count > 1) & (query_count > 0)
    return buckets.where(join_cost > pairs_per_bucket).select(
        "bucket", "entry", splittable.alias("splittable")
    )


def _compare_within_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    entries = members.where("is_listed").select(
        "bucket", F.struct("name", "text").alias("entry")
    )
    return _filter_by_edit_distance(members.join(entries, "bucket"), max_distance)


def _filter_by_edit_distance(pairs: DataFrame, max_distance: int) -> DataFrame:
    distance = F.levenshtein("text", "entry.text", max_distance)
    scored_pairs = pairs.where(~F.col("is_listed")).select(
        "name", F.col("entry.name").alias("nearest"), distance.alias("distance")
    )
    return scored_pairs.where(F.col("distance") >= 0)
