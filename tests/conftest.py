from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameReader

from leadloom.session import build_session
from tests.odd_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The suite runs hundreds of tiny jobs, which finish faster without the JVM's optimizing compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sample tables at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small tables with edge-case values, ties, duplicates and skewed keys, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def opened_files(monkeypatch):
    """Record the input files of every table read during the test."""
    files = []

    def track_input_files(read_method):
        def wrapper(*args, **kwargs):
            df = read_method(*args, **kwargs)
            files.extend(df.inputFiles())
            return df

        return wrapper

    for method in ("load", "parquet"):
        monkeypatch.setattr(
            DataFrameReader, method, track_input_files(getattr(DataFrameReader, method))
        )
    return files


@pytest.fixture(scope="session")
def started_cases():
    return {}


@pytest.fixture(scope="session")
def pool(spark):
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, spark, pool, started_cases):
    """Run ``check(session, **parameters)`` concurrently for the cases of a parametrized test.

    Tiny Spark jobs leave most cores idle, so the first case submits all selected cases to the thread pool, each
    with its own Spark session. Every case then waits for its own result.
    """

    def run(check) -> None:
        if request.node not in started_cases:
            for case in request.session.items:
                if case.function is request.function:
                    started_cases[case] = pool.submit(
                        check, spark.newSession(), **case.callspec.params
                    )
        started_cases[request.node].result()

    return run
