"""Fallback parser for the rare JSON strings that exceed Spark's parser limits. Runs in Python workers."""

from __future__ import annotations

import json
import sys

import pyarrow as pa

# Python's parser needs a stack frame per level of nesting.
_FRAMES = 10_000


def parse_json_objects(texts: pa.Array, schema: pa.StructType) -> pa.Array:
    """Parse each non-null string into an error code (``fault``) or the object ``members`` that match ``schema``."""
    result_type = pa.struct({"fault": pa.string(), "members": schema})
    if texts.null_count == len(texts):
        return pa.nulls(len(texts), result_type)
    sys.setrecursionlimit(max(sys.getrecursionlimit(), _FRAMES))
    return pa.array(
        [text and _parse_json_object(text, schema) for text in texts.to_pylist()],
        result_type,
    )


def _parse_json_object(text: str, schema: pa.StructType) -> dict:
    try:
        # Numeric values are unused; only their type matters. int rejects NaN and Infinity, as the JSON spec does.
        value = json.loads(
            text,
            object_pairs_hook=_reject_duplicate_keys,
            parse_int=len,
            parse_float=len,
            parse_constant=int,
        )
    except ValueError:
        return {"fault": "not_json"}
    except RecursionError:
        return {"fault": "too_deep"}
    if not isinstance(value, dict):
        return {"fault": "not_object"}
    return {
        "members": {
            field.name: _typed_value_or_none(value.get(field.name), field.type)
            for field in schema
        }
    }


def _reject_duplicate_keys(members: list[tuple]) -> dict:
    by_key = dict(members)
    if len(by_key) < len(members):
        raise ValueError("A key is repeated")
    return by_key


def _typed_value_or_none(value: object, kind: pa.DataType) -> object:
    if pa.types.is_list(kind):
        return (
            [_typed_value_or_none(element, kind.value_type) for element in value]
            if isinstance(value, list)
            else None
        )
    return value.encode(errors="replace") if isinstance(value, str) else None
