"""Strict JSON parsing and serialization."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from leadloom.functions import large_json
from leadloom.functions.large_json import parse_json_objects
from leadloom.functions.text import trim_whitespace
from leadloom.schemas import TEXT, TEXT_LIST, build_schema

# Variant schema names accepted for each data type. An empty array has no element type.
_JSON_TYPES = {TEXT: ("STRING",), TEXT_LIST: ("ARRAY<STRING>", "ARRAY<VOID>")}
# Spark's parser fails on a 1,000-character number, 1,000 levels of nesting or a 50,000-character key.
# Its other limits are higher.
_NEAR_NUMBER_OR_DEPTH_LIMIT = 990
_NEAR_LENGTH_LIMIT = 49_000

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(large_json)


def is_canonical_json(text: Column, parsed: Column, schema: StructType) -> Column:
    """Check that ``text`` is exactly the fields of ``parsed`` in order, with no escapes, compact or single-spaced.

    ``from_json`` is fast but permissive: it coerces types and ignores duplicate keys and trailing text. If
    serializing its result reproduces the input exactly, none of those cases occurred.
    """

    def serialize(space: str) -> Column:
        parts = []
        for field in schema:
            key = f'{"," + space if parts else "{"}"{field.name}":{space}'
            if field.dataType == TEXT_LIST:
                parts += [
                    F.lit(f'{key}["'),
                    F.array_join(parsed[field.name], f'",{space}"'),
                    F.lit('"]'),
                ]
            else:
                parts += [F.lit(f'{key}"'), parsed[field.name], F.lit('"')]
        return F.concat(*parts, F.lit("}"))

    return F.coalesce((text == serialize("")) | (text == serialize(" ")), F.lit(False))


def parse_with_checksum(text: Column) -> Column:
    """Parse ``[<text>, <hash of text>]`` as a variant. Return null for invalid JSON or duplicate object keys.

    Spark's parser stops after the first value and ignores trailing content. The checksum detects this: it is
    the second array element only if the text is exactly one JSON value.
    """
    checksum = F.xxhash64(text).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), trim_whitespace(text), F.lit(","), checksum, F.lit("]"))
    )


@dataclass(frozen=True)
class StrictJson:
    """A raw ``text`` column paired with its :func:`parse_with_checksum` result, ``sealed``."""

    text: Column
    sealed: Column

    def is_json(self) -> Column:
        """Check whether the text is exactly one JSON value. The other methods are only meaningful if it is."""
        return F.try_variant_get(self.sealed, "$[1]", "long").eqNullSafe(
            F.xxhash64(self.text)
        )

    def is_object(self) -> Column:
        """Check whether the parsed value is a JSON object."""
        return F.try_variant_get(self.sealed, "$[0]", "struct<>").isNotNull()

    def member(self, field: StructField) -> Column:
        """Extract ``field`` from the object without type coercion. Return null if missing or of the wrong type."""
        path = f"$[0].{field.name}"
        actual_type = F.schema_of_variant(
            F.try_variant_get(self.sealed, path, "variant")
        )
        value = F.try_variant_get(self.sealed, path, field.dataType.simpleString())
        return F.when(actual_type.isin(*_JSON_TYPES[field.dataType]), value)

    def second_opinion(self, schema: StructType, is_rejected: Column) -> Column:
        """Fall back to Python's parser for rejected text that may have exceeded Spark's parser limits.

        Return a struct of the error code (``fault``), if any, and the ``members`` of ``schema``. All other text
        stays in the JVM and yields null.
        """
        size_bytes = F.octet_length(self.text)
        limit = _NEAR_NUMBER_OR_DEPTH_LIMIT
        has_long_number = self.text.rlike(f"(?<![0-9.eE+-])[0-9.eE+-]{{{limit}}}")
        may_exceed_depth = F.regexp_count(self.text, F.lit(r"[\[{]")) >= limit
        needs_fallback = (
            is_rejected
            & (size_bytes >= limit)
            & ((size_bytes >= _NEAR_LENGTH_LIMIT) | has_long_number | may_exceed_depth)
        )
        arrow_type = to_arrow_type(schema)
        parse_udf = F.arrow_udf(
            lambda texts: parse_json_objects(texts, arrow_type),
            build_schema(fault=TEXT, members=schema),
        )
        return parse_udf(F.when(needs_fallback, trim_whitespace(self.text)))


def row_as_json(*columns: Column | str) -> Column:
    """Serialize ``columns`` in order as a compact JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
