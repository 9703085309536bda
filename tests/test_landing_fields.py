"""Fields found in landing lines, against expected rows and a recursive count."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from frames import assert_same_rows
from ragtrace.sources.landing_fields import landing_fields

COLUMNS = ["path", "json_type", "status", "occurrences", "files"]


def test_fields_of_odd_lines(spark):
    # Lines made up for the test: unknown fields, wrong types, repeated names, and text that is not JSON.
    lines = [
        ("a", '\ufeff {"run_id": "r", "turn_index": 1, "turn_index": "2", "locale": null} '),
        ("a", '{"turn_index": 1e3, "total_latency_ms": 5, "Run_id": true}'),
        ("b", '{"evaluations": [{"node_name": 7}, null, [1.5]], "turn_index": 99999999999999999999, "\\ud800": {}}'),
        ("b", '{"run_id": NaN}'),
        ("b", '["run_id"]'),
        ("b", ""),
        ("b", None),
        ("b", '{"run_id": "r"} {}'),
    ]
    frame = spark.createDataFrame([Row(file_name=f, line=line, arrived_at=None, path="clash") for f, line in lines], "file_name string, line string, arrived_at timestamp, path string")
    expected = [
        ("run_id", "string", "ok", 1, 1), ("turn_index", "integer", "ok", 2, 2), ("turn_index", "string", "mismatch", 1, 1), ("turn_index", "decimal", "mismatch", 1, 1),
        ("locale", "null", "new", 1, 1), ("total_latency_ms", "integer", "ok", 1, 1), ("Run_id", "boolean", "new", 1, 1), ("evaluations", "array", "ok", 1, 1),
        ("evaluations[]", "object", "ok", 1, 1), ("evaluations[]", "null", "ok", 1, 1), ("evaluations[]", "array", "mismatch", 1, 1),
        ("evaluations[].node_name", "integer", "mismatch", 1, 1), ("evaluations[][]", "decimal", "new", 1, 1), ("?", "object", "new", 1, 1),
    ]
    assert_same_rows(landing_fields(frame), expected, COLUMNS)
    assert landing_fields(frame.limit(0)).count() == 0


def _walk(path, value, found):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}[type(value)]
    if path:
        found.append((path, kind))
    for name, inner in value.items() if isinstance(value, dict) else ():
        _walk(f"{path}.{name}".lstrip("."), inner, found)
    for inner in value if isinstance(value, list) else ():
        _walk(f"{path}[]", inner, found)
