"""Complete strict JSON objects only, and one result row per left row in point-in-time joins."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerlens.functions.profile_json import is_strict_object, with_profile_fields
from ledgerlens.operators.asof import as_of_latest
from ledgerlens.plans.monitoring import score_drift
from ledgerlens.sources.tables import load_sources


def test_text_after_the_object_is_rejected(spark):
    # Made-up profiles, most of them deliberately corrupted.
    good = ['{"a":1}', ' {"a":{"b":[1,2]}} ', "{}"]
    bad = ['{"a":1} {"b":2}', '{"a":1}}', '{"a":1} junk }', '{"a":1},{"b":2}', '[{"a":1}]', "not json", '{"a":', "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, content string")
    found = {r.i for r in df.where(is_strict_object("content")).collect()}
    assert found == set(range(len(good)))


def test_group_stored_as_text_needs_to_be_complete(spark):
    # Made-up profiles: the group is JSON text inside the object, the second with trailing text.
    rows = [(i, json.dumps({"user_name": "n", "user_basic": group})) for i, group in enumerate(('{"age":"30"}', '{"age":"30"} x }'))]
    df = with_profile_fields(spark.createDataFrame(rows, "i int, content string"), keep=["i"])
    assert {r.i: (r.user_name, r.age) for r in df.select("i", "user_name", "age").collect()} == {0: ("n", "30"), 1: ("n", None)}


def test_rows_without_a_key_return_once(spark):
    day = dt.datetime(2019, 1, 1)
    left = spark.createDataFrame([(None, day), (1, day), (1, day)], "k long, t timestamp")
    right = spark.createDataFrame([(1, day, 5), (None, day, 6)], "k long, u timestamp, v int")
    found = as_of_latest(left, right, "k", "t", "u", ["v"]).select("k", F.col("asof.v")).collect()
    assert sorted((r.k or 0, r.v or 0) for r in found) == [(0, 0), (1, 5), (1, 5)]


def _filters(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter " in line]


def test_filter_on_fields_repeats_no_parse(spark):
    # A made-up profile.
    df = spark.createDataFrame([(1, '{"user_name":"n","user_basic":{"age":"30"}}')], "i int, content string").repartition(1)
    found = with_profile_fields(df, keep=["i"]).where("age = '30' AND user_name = 'n'")
    assert found.count() == 1
    assert _filters(found) and not any("from_json" in line for line in _filters(found))


def test_score_drift_parses_before_it_filters(spark, sf_tiny):
    found = _filters(score_drift(load_sources(spark, sf_tiny)))
    assert found and not any("from_json" in line for line in found)
