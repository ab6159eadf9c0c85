"""Versioned job outputs that are replaced atomically on rerun.

Each write goes to a new directory ``<path>/version=<n>``, and the current output is the latest version with a
``_SUCCESS`` marker. Readers never see partial results, a failed run leaves the previous output in place, and nothing
is ever deleted. Cleanup of superseded versions is left to the storage retention policy.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession

from leadloom import paths

log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"


def publish(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Replace the output at ``path`` with ``df`` and return the data read back from storage."""
    version_dir = write_version(df, path, partition_by, file_format)
    return (
        df.sparkSession.read.schema(df.schema)
        .format(file_format)
        .load(version_dir)
        .select(*df.columns)
    )


def read_output(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the latest committed version of the output at ``path``."""
    return spark.read.format(file_format).load(current_folder(spark, path))


def current_folder(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version of the output at ``path``."""
    version_dirs = list(current_folders(spark, path).values())
    if not version_dirs:
        raise FileNotFoundError(f"Nothing has been published at {path}")
    return version_dirs[0]


def current_folders(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Map each output path matching a glob pattern to the directory of its latest committed version."""
    markers = paths.glob_paths(spark, f"{pattern}/version=*/{_SUCCESS_MARKER}")
    committed_dirs = [marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers]
    return {
        version_dir.rpartition("/")[0]: version_dir
        for version_dir in sorted(committed_dirs, key=folder_number)
    }


def write_version(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    file_format: str = "parquet",
) -> str:
    """Write the next version of an output and return its directory."""
    existing_versions = map(
        folder_number, paths.glob_paths(df.sparkSession, f"{path}/version=*")
    )
    version_dir = f"{path}/version={max(existing_versions, default=0) + 1}"
    writer = df.write.format(file_format).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    # By default, the JSON writer truncates timestamps to millisecond precision.
    writer.partitionBy(*partition_by).save(
        version_dir, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    log.info("Wrote %s", version_dir)
    return version_dir


def folder_number(folder: str) -> int:
    """Parse the number from a directory name such as ``version=3``."""
    return int(re.search(r"=(-?\d+)$", folder).group(1))
