"""Parsing one exported JSON record into a flat text map.

Spark's JSON reader re-prints numbers through a double (``1.5492758340E+09``
becomes ``1.549275834E9``) and accepts trailing text after the object, while
the clean layer keeps numbers exactly as written and rejects anything that is
not one complete object.  So this small parser runs inside an Arrow UDF: Spark still partitions and schedules the work, and only the
per-record decode happens in Python.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _Number(str):
    """A JSON number, kept as the text it was written as."""


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)


def _dump(v) -> str:
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, _Number):
        return str.__str__(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join(_dump(x) for x in v) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _dump(x) for k, x in v.items()) + "}"


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, _Number):
        return str.__str__(v)
    if isinstance(v, str):
        return v
    return _dump(v)


def _valid(s: str | None) -> str | None:
    """The text with a replacement character for each half of a broken surrogate pair."""
    if s is None or s.isascii():
        return s
    return s.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def parse_record(s: str | None, decoder: json.JSONDecoder | None = None) -> dict | None:
    """Top-level keys of one JSON object to text values, or None if ``s`` is
    not exactly one complete JSON object.

    Strings are unquoted, numbers kept as written, nested values become
    compact JSON text and JSON null stays null.
    """
    if s is None:
        return None
    try:
        obj = (decoder or _decoder()).decode(s)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    if "\\u" not in s:  # only escapes can write half a pair
        return {k: _text(v) for k, v in obj.items()}
    return {_valid(k): _valid(_text(v)) for k, v in obj.items()}


def _parse_batch(payloads: pa.Array) -> pa.Array:
    decoder = _decoder()
    starts, keys, values = [], [], []
    for s in payloads.to_pylist():
        record = parse_record(s, decoder)
        starts.append(None if record is None else len(keys))
        if record:
            keys += record.keys()
            values += record.values()
    return pa.MapArray.from_arrays(pa.array([*starts, len(keys)], pa.int32()), pa.array(keys, pa.string()), pa.array(values, pa.string()))


# Marked nondeterministic only so the optimizer never copies the call into
# both a filter and a projection: each payload is decoded exactly once.
_parse_records = F.arrow_udf(_parse_batch, T.MapType(T.StringType(), T.StringType())).asNondeterministic()


def parse_json_record(c: Column) -> Column:
    """Column form of :func:`parse_record`."""
    return _parse_records(c)
