"""The distributed carry-forward scan equals a running last-non-NULL window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.scan import carry_last
from tests.helpers import assert_same, spark_rows


def test_carry_last_matches_window(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        k = 1 if i % 3 else rng.randint(2, 40)  # key 1 holds two thirds of the rows
        v = rng.randint(0, 9) if rng.random() < 0.1 else None
        rows.append((k, i, None if v is None else {"v": v, "tag": f"t{v}"}))
    df = spark.createDataFrame(rows, "k long, t long, val struct<v:int,tag:string>").repartition(5)
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("carried", F.last("val", ignorenulls=True).over(w))
    got = carry_last(df, "k", [F.col("t")], "val", "carried", partitions=7)
    assert_same(spark_rows(got, ["k", "t", "carried"]), spark_rows(want, ["k", "t", "carried"]), "scan")


def test_point_in_time_score_with_forced_hot_persons(spark, odd_dir, monkeypatch):
    import ledgerlens.operators.joins as J
    from ledgerlens.plans.analytics import bureau_score_at_order
    from ledgerlens.sources.tables import load_sources

    src = load_sources(spark, odd_dir)
    normal = spark_rows(bureau_score_at_order(src))
    monkeypatch.setattr(J, "HOT_KEY_ROWS", 5)  # persons with 5+ events take the distributed scan
    assert_same(spark_rows(bureau_score_at_order(src)), normal, "score")


def test_order_velocity_with_forced_hot_persons(spark, odd_dir, monkeypatch):
    import ledgerlens.operators.joins as J
    from ledgerlens.plans.analytics import person_order_velocity
    from ledgerlens.sources.tables import load_sources

    src = load_sources(spark, odd_dir)
    normal = spark_rows(person_order_velocity(src))
    monkeypatch.setattr(J, "HOT_KEY_ROWS", 4)
    assert_same(spark_rows(person_order_velocity(src)), normal, "velocity")
