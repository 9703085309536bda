"""Which fields landing files really carry, and whether staging can hold them.

Every value of a line has a path: member names from the top joined by ``.``, with ``[]``
for the elements of an array (``evaluations[].node_name``). Lines are read in tasks, which
send on only one count per file, path and type.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragtrace.sources.landing import clean_line
from ragtrace.sources.schema import TURN_RECORD

FOUND = "file_name string, path string, json_type string, occurrences long, first_arrived_at timestamp"

#: JSON types that a column type can hold, besides null.
HOLDS = {
    T.LongType: ("integer",),
    T.DoubleType: ("integer", "decimal"),
    T.BooleanType: ("boolean",),
    T.StringType: ("string",),
    T.TimestampType: ("string",),
    T.ArrayType: ("array",),
    T.StructType: ("object",),
}


class _Members(list):
    """The members of a JSON object in order, repeated names included."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers are told apart by how they are written, so their values are not needed.
_DECODER = json.JSONDecoder(object_pairs_hook=_Members, parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_no_constant)
_TYPES = {_Members: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}


def value_types(line: str) -> list[tuple[str, str]]:
    """Path and JSON type of every value in a line; none unless the line is one JSON object.

    Half of a surrogate pair in a member's name, which UTF-8 cannot hold, reads ``?``.
    """
    try:
        record = _DECODER.decode(line)
    except (ValueError, RecursionError):
        return []
    if not isinstance(record, _Members):
        return []
    found, waiting = [], [("", record)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, _Members):
            inner = [(f"{path}.{name}" if path else name, v) for name, v in ((n.encode("utf-8", "replace").decode(), v) for n, v in value)]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found += [(p, _TYPES[type(v)]) for p, v in inner]
        waiting += [(p, v) for p, v in inner if isinstance(v, list)]
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, first = Counter(), {}
        for name, line, arrived in zip(*(batch.column(c).to_pylist() for c in ("file_name", "line", "arrived_us")), strict=True):
            for key in value_types(line or ""):
                key = (name, *key)
                counts[key] += 1
                if arrived is not None:
                    first[key] = min(arrived, first.get(key, arrived))
        rows = [(*key, n, first.get(key)) for key, n in counts.items()]
        kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.timestamp("us", "UTC"))
        yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["file_name", "path", "json_type", "occurrences", "first_arrived_at"])


def held_types(kind: T.DataType, path: str = "") -> Iterator[tuple[str, tuple[str, ...]]]:
    """Every path of a declared type with the JSON types that it can hold."""
    if path:
        yield path, (*HOLDS[type(kind)], "null")
    if isinstance(kind, T.ArrayType):
        yield from held_types(kind.elementType, f"{path}[]")
    elif isinstance(kind, T.StructType):
        for field in kind:
            yield from held_types(field.dataType, f"{path}.{field.name}" if path else field.name)


def landing_fields(lines: DataFrame, declared: T.StructType = TURN_RECORD) -> DataFrame:
    """One row per path and JSON type in ``lines`` (file_name, line, arrived_at).

    ``status`` is ``new`` for a path that ``declared`` lacks, ``mismatch`` where its type
    cannot hold the values, else ``ok``. Lines that are not one JSON object are left out,
    repeated lines and members count each time. No lines give no rows.
    """
    texts = lines.select("file_name", clean_line("line").alias("line"), F.unix_micros("arrived_at").alias("arrived_us"))
    found = texts.mapInArrow(_count, FOUND).groupBy("path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"), F.count_distinct("file_name").alias("files"), F.min("first_arrived_at").alias("first_arrived_at")
    )
    # One row per declared field, whatever the data.
    fields = lines.sparkSession.createDataFrame(list(held_types(declared)), "path string, _held array<string>")
    status = F.when(F.col("_held").isNull(), "new").when(F.array_contains("_held", F.col("json_type")), "ok").otherwise("mismatch")
    return found.join(F.broadcast(fields), "path", "left").select("path", "json_type", status.alias("status"), "occurrences", "files", "first_arrived_at")
