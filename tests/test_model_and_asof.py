"""Point-in-time lookups against brute force, and the overdue model's held-out quality."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerlens.operators.asof import as_of_latest
from ledgerlens.plans import model as ML
from ledgerlens.plans.analytics import order_bad_flags
from ledgerlens.sources.tables import load_sources


def test_as_of_latest_matches_brute_force(spark):
    t = dt.datetime
    left = spark.createDataFrame([(1, "a", t(2019, 1, 5)), (1, "b", t(2019, 1, 1)), (2, "c", t(2019, 1, 9)),
                                  (None, "d", t(2019, 1, 9)), (3, "e", t(2019, 1, 9))], "k long, id string, ts timestamp_ntz")
    right = spark.createDataFrame([(1, t(2019, 1, 3), 10, "r2"), (1, t(2019, 1, 5), 11, "r9"), (1, t(2019, 1, 5), 12, "r1"),
                                   (2, t(2019, 1, 10), 13, "r0"), (1, None, 99, "rx")],
                                  "k long, at timestamp_ntz, v int, tb string")
    got = {r.id: (None if r.asof is None else r.asof.v) for r in
           as_of_latest(left, right, "k", "ts", "at", ["v"], [F.col("tb")]).collect()}
    assert got == {"a": 12, "b": None, "c": None, "d": None, "e": None}


def test_overdue_model_separates_held_out_orders(spark, odd_dir, tmp_dir):
    src = load_sources(spark, odd_dir)
    scored = ML.train_and_score(src, os.path.join(tmp_dir, "model")).persist()
    rows = scored.collect()
    assert rows and all(0.0 <= r.p_bad <= 1.0 for r in rows)
    o = src.rental_orders.select("trade_no", "dt_created").distinct()
    period = scored.join(o, "trade_no").agg(F.min("dt_created"), F.max("dt_created")).first()
    assert period[0] >= ML.TRAIN_BEFORE and period[1] <= ML.SCORE_UNTIL
    labels = order_bad_flags(src).select("trade_no", F.col("is_bad").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_bad", labelCol="label").evaluate(scored.join(labels, "trade_no"))
    assert auc >= 0.60
    assert os.path.isdir(os.path.join(tmp_dir, "model", "stages"))
