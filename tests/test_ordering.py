"""Row numbering: the distributed path for very large groups equals the window path."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators.numbering import global_row_number
from ledgerlens.operators.ordering import asc, desc, hot_groups_by_size, number_rows
from ledgerlens.plans import sections as S
from ledgerlens.sources.tables import load_sources
from tests.helpers import assert_same, spark_rows


def _sample(spark):
    t = dt.datetime(2019, 1, 1)
    rows = [("hot", i % 7, t + dt.timedelta(minutes=i % 13), f"x{i % 5}") for i in range(400)]
    rows += [("hot", 1, t, "x1")] * 20  # exact repeats inside the hot group
    rows += [("cold", i, None if i % 3 == 0 else t, None) for i in range(5)]
    rows += [(None, 1, t, "n")]
    return spark.createDataFrame(rows, "g string, a int, ts timestamp_ntz, s string").repartition(6)


def test_hot_groups_number_like_window(spark):
    df = _sample(spark)
    order = [desc("ts"), asc("a"), asc("s")]
    window = number_rows(df, ["g"], order)
    split = number_rows(df, ["g"], order, hot_groups=hot_groups_by_size(df, ["g"], 50))
    assert_same(spark_rows(split), spark_rows(window), "numbering")
    ids = [r.row_no for r in split.where("g = 'hot'").collect()]
    assert sorted(ids) == list(range(1, 421))


def test_sections_with_forced_hot_keys(spark, odd_dir, monkeypatch):
    import ledgerlens.operators.joins as J

    src = load_sources(spark, odd_dir)
    normal = {n: spark_rows(getattr(S, n)(src)) for n in ("login_history", "application_history", "collection_calls")}
    monkeypatch.setattr(J, "HOT_KEY_ROWS", 30)  # many keys become hot: salted joins, distributed numbering
    for n, rows in normal.items():
        assert_same(spark_rows(getattr(S, n)(src)), rows, n)


def test_global_row_number(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(7)
    got = sorted((r.k, r.row_no) for r in global_row_number(df, [F.col("k").desc()]).collect())
    assert got == sorted((k, 1000 - k) for k in range(1000))


def test_salted_left_join_equals_plain_join(spark):
    from ledgerlens.operators.joins import left_join_balanced

    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (9, "e")], "k long, tag string")
    right = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 5), (3, 6)], "rk long, v int")
    plain = left.join(right, left.k == right.rk, "left")
    salted = left_join_balanced(left, right, "k", "rk", min_rows=50, buckets=8)
    assert_same(spark_rows(salted), spark_rows(plain), "salted")


def test_rows_of_an_account_are_numbered_once_for_all_its_orders(spark, sf_tiny):
    plan = S.login_history(load_sources(spark, sf_tiny))._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(_r_key" in plan
