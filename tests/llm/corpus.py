"""Synthetic text and DataFrame builders for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

_SYLLABLES = "ba ke li mo nu ra se ti vo zu än ço".split()

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *"row row_key kept size shard slot unit content spans matches start end ids anchor route tie_break".split(),
    *"n_words n_tokens component_id label signature redacted position tokens section record_id _salt a.b".split(),
)


def generate_words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(seed: object, count: int) -> str:
    """Generate ``count`` words of text, with ten words per sentence and three sentences per line."""
    words = generate_words(seed, count)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def generate_random_strings(
    fragments: list[str], count: int, longest: int = 12
) -> list[str]:
    """Generate ``count`` strings by concatenating randomly chosen ``fragments``."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(longest))) for _ in range(count)
    ]


EDGE_CASE_DOCUMENTS = [
    (-3, None),
    (-2, ""),
    (-1, " \t\r\n\x0b\x0c"),
    (1000, "\x00"),
    (1001, "🌿 \u00a0\u2028 é 漢字 \ufeff<|endoftext|>"),
    (1002, "x" * 30_000),
    (1003, generate_prose("long", 30_000)),
    (1004, generate_prose("twice", 80)),
    (1004, generate_prose("twice", 80)),
    (1005, generate_prose("one text", 80)),
    (1005, generate_prose("another under the same id", 80)),
    (None, generate_prose("no id", 80)),
    (None, None),
    (2**63 - 1, generate_prose("last", 80)),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame from ``rows``, adding any ``CLASHING_COLUMNS`` not in ``schema``."""
    struct_type = DataType.fromDDL(schema)
    data = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    extra_columns = [
        F.lit("mine").alias(name)
        for name in CLASHING_COLUMNS
        if name not in struct_type.names
    ]
    return (
        spark.createDataFrame(data, struct_type)
        .repartition(3)
        .select("*", *extra_columns)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def read_sample_rows(sample_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{sample_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan runs no Python code on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
