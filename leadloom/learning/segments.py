"""Customer segmentation by company size and age, for territory and quota planning."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.joins import lookup_join
from leadloom.operators.relational import require
from leadloom.sources.outputs import publish
from leadloom.workspace import materialize_with_metrics

FEATURE_COLUMNS = ("log_revenue", "log_employees", "year_established")
POINTS_PER_TASK = 50_000
# K-means converges when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005


def segment_accounts(
    accounts: DataFrame, output_dir: str, num_segments: int = 6, seed: int = 7
) -> DataFrame:
    """Cluster accounts with complete features, returning each one's 1-based ``segment`` and centroid ``distance``.

    Distances use standardized features. Each segment's size and centroid are written to ``<output_dir>/centres``,
    with the centroid in both standardized and original units (revenue, employees and founding year).
    """
    points, count = _standardize_features(accounts)
    if count:
        # Seeded k-means initialization depends on row placement, so partition and sort by account for reproducibility.
        partitioned = points.repartition(
            count // POINTS_PER_TASK + 1, "account"
        ).sortWithinPartitions("account")
        model = KMeans(k=num_segments, seed=seed, maxIter=200, tol=TOLERANCE).fit(
            partitioned
        )
        assigned = model.transform(points).withColumn(
            "segment", F.col("prediction") + 1
        )
    else:
        assigned = points.withColumn("segment", F.lit(1))

    segment_stats = assigned.groupBy("segment").agg(
        F.count("*").alias("accounts"),
        F.struct(
            *[F.avg(F.col("point")[name]).alias(name) for name in FEATURE_COLUMNS]
        ).alias("centre"),
        F.exp(F.avg("log_revenue")).alias("typical_revenue"),
        F.exp(F.avg("log_employees")).alias("typical_employees"),
        F.avg("year_established").alias("typical_year"),
    )
    centroids = publish(segment_stats, f"{output_dir}/centres")
    distance = F.sqrt(
        sum(
            (F.col("point")[name] - F.col("centre")[name]) ** 2
            for name in FEATURE_COLUMNS
        )
    )
    return lookup_join(assigned, centroids, ["segment"]).select(
        "account", "segment", distance.alias("distance")
    )


def _standardize_features(accounts: DataFrame) -> tuple[DataFrame, int]:
    """Return one ``point`` per account, with features scaled to zero mean and unit variance, and the row count."""
    # The log of a non-positive revenue or employee count is null, which drops the account.
    raw_features = accounts.groupBy("account").agg(
        F.log(F.max("revenue")).alias("log_revenue"),
        F.log(F.max("employees")).alias("log_employees"),
        F.max("year_established").cast("double").alias("year_established"),
    )
    points, metrics = materialize_with_metrics(
        require(raw_features, "account", *FEATURE_COLUMNS),
        count=F.count("*"),
        **{
            name: F.array(
                F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name))
            )
            for name in FEATURE_COLUMNS
        },
    )
    scaled = []
    for name in FEATURE_COLUMNS:
        mean, stddev = metrics[name]
        scaled.append(
            ((F.col(name) - mean) / stddev if stddev else F.lit(0.0)).alias(name)
        )
    standardized = points.withColumns(
        {"point": F.struct(*scaled), "features": array_to_vector(F.array(*scaled))}
    )
    return standardized, metrics["count"]
