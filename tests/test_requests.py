"""Request validation and extraction against a plain-Python statement of the same rules."""

import json
import math
import re

import pytest

from shoplens.operators import requests as ops
from shoplens.plans import requests as plans
from tests.conftest import data_dir

FIELDS = ["feature_0", "feature_1", "feature_2", "feature_3", "feature_4"]
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _reject(token):
    raise ValueError(token)


def _as_number(x):
    if isinstance(x, bool):
        return 1.0 if x else 0.0
    if isinstance(x, (int, float)):
        v = float(x)
        return v if math.isfinite(v) else None
    if isinstance(x, str):
        t = x.strip(" ")
        if NUMBER.fullmatch(t):
            v = float(t)
            return v if math.isfinite(v) else None
    return None


def expected_validation(body):
    if body is None:
        return "no_data", None
    text = body[1:] if body.startswith("﻿") else body
    if text == "":
        return "no_data", None
    try:
        v = json.loads(text, parse_constant=_reject)
    except ValueError:
        return "invalid_json", None
    if not v:
        return "no_data", None
    if not isinstance(v, dict):
        return "not_object", None
    for f in FIELDS:
        if f not in v:
            return f"missing_{f}", None
    values = [_as_number(v[f]) for f in FIELDS]
    if any(x is None for x in values):
        return "not_numeric", None
    return None, values


def expected_extract(body):
    if body is None:
        return None, [None] * 5
    text = body[1:] if body.startswith("﻿") else body
    try:
        v = json.loads(text, parse_constant=_reject)
    except ValueError:
        return None, [None] * 5
    if not isinstance(v, dict):
        return None, [None] * 5
    vals = []
    for f in FIELDS:
        x = v.get(f)
        vals.append(float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None)
    return len(v), vals


# Request bodies made up for the test, one per rule and edge.
EDGE_BODIES = [
    None, "", "﻿", "null", "false", "true", "0", "0.0", "1", '""', '"x"', "[]", "[1]", "{}",
    '{"feature_0": 1}', "{bad json", '{"feature_0": 1, "feature_1": 2, "feature_2": 3, "feature_3": 4}',
    '{"feature_0": 1, "feature_1": 2, "feature_2": 3, "feature_3": 4, "feature_4": 5}',
    '{"feature_0": "1.5", "feature_1": " -2e3 ", "feature_2": true, "feature_3": false, "feature_4": 0}',
    '{"feature_0": "nan", "feature_1": 2, "feature_2": 3, "feature_3": 4, "feature_4": 5}',
    '{"feature_0": null, "feature_1": 2, "feature_2": 3, "feature_3": 4, "feature_4": 5}',
    '{"feature_0": [1], "feature_1": 2, "feature_2": 3, "feature_3": 4, "feature_4": 5}',
    '{"feature_0": {"a": 1}, "feature_1": 2, "feature_2": 3, "feature_3": 4, "feature_4": 5}',
    '{"feature_0": "1d", "feature_1": 2, "feature_2": 3, "feature_3": 4, "feature_4": 5}',
    '{"feature_0": 1e400, "feature_1": 2, "feature_2": 3, "feature_3": 4, "feature_4": 5}',
    '{"feature_0": "word", "feature_1": 2, "feature_2": 3, "feature_3": 4, "feature_4": 5, "extra": 1}',
    '﻿{"feature_0": 1, "feature_1": 2, "feature_2": 3, "feature_3": 4, "feature_4": 5}',
    '{"feature_1": 2, "feature_2": 3, "feature_3": 4, "feature_4": 5}',
    '  {"feature_0": .5, "feature_1": 2, "feature_2": 3, "feature_3": 4, "feature_4": 5}',
    '{"feature_0": ".5", "feature_1": "+2.", "feature_2": "1E-2", "feature_3": 4, "feature_4": 5}',
]


def _requests(spark, sf):
    if sf == "edges":
        rows = [(i, b) for i, b in enumerate(EDGE_BODIES)]
        return spark.createDataFrame(rows, "request_id bigint, body string")
    return spark.read.parquet(f"{data_dir(sf)}/score_requests.parquet")


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if a == b:
        return True
    return abs(a - b) <= 1e-12 * max(1.0, abs(b))


@pytest.mark.parametrize("sf", ["edges", "sf0.001", "odd"])
def test_validation_matches_python_rules(spark, sf):
    reqs = _requests(spark, sf)
    bodies = {r["request_id"]: r["body"] for r in reqs.collect()}
    got = {r["request_id"]: r for r in ops.validate_requests(reqs).collect()}
    assert set(got) == set(bodies)
    for rid, body in bodies.items():
        code, values = expected_validation(body)
        row = got[rid]
        assert row["error_code"] == code, (body, row)
        for i, f in enumerate(FIELDS):
            assert _close(row[f], None if values is None else values[i]), (body, row)


@pytest.mark.parametrize("sf", ["edges", "sf0.001", "odd"])
def test_extraction_matches_python_rules(spark, sf):
    reqs = _requests(spark, sf)
    bodies = {r["request_id"]: r["body"] for r in reqs.collect()}
    got = {r["request_id"]: r for r in ops.extract_json_fields(reqs).collect()}
    for rid, body in bodies.items():
        n_keys, values = expected_extract(body)
        row = got[rid]
        assert row["n_keys"] == n_keys, (body, row)
        for i, f in enumerate(FIELDS):
            assert _close(row[f], values[i]), (body, row)


def test_error_summary_counts_codes(spark):
    base = data_dir("sf0.001")
    summary = {r["error_code"]: r["n"] for r in plans.request_error_summary(spark, base).collect()}
    bodies = [r["body"] for r in spark.read.parquet(f"{base}/score_requests.parquet").collect()]
    want = {}
    for b in bodies:
        code = expected_validation(b)[0] or "ok"
        want[code] = want.get(code, 0) + 1
    assert summary == want


def test_scored_responses_agree_with_validation(spark):
    base = data_dir("sf0.001")
    scored = {r["request_id"]: r for r in plans.score_request_batch(spark, base).collect()}
    checked = {r["request_id"]: r for r in plans.validate_requests(spark, base).collect()}
    assert set(scored) == set(checked)
    for rid, row in scored.items():
        body = json.loads(row["response"])
        if checked[rid]["error_code"] is None:
            assert row["status"] == 200
            assert body["prediction"] in (0, 1)
            assert body["input"] == {f: checked[rid][f] for f in FIELDS}
        else:
            assert row["status"] == 400
            assert body == {"error": checked[rid]["error_code"]}


def test_bodies_must_be_one_whole_value(spark):
    fields = ", ".join(f'"feature_{i}": {i}' for i in range(5))
    bodies = {"{%s} trailing" % fields: "invalid_json", "{%s}{%s}" % (fields, fields): "invalid_json", "[] x": "invalid_json",
              '{%s, "feature_0": 7}' % fields: None, '{%s, "feature_0": "1\\n"}' % fields: "not_numeric", "1], [2": "invalid_json"}
    rows = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    got = {r["request_id"]: r["error_code"] for r in ops.validate_requests(rows).collect()}
    assert got == dict(enumerate(bodies.values()))
