"""Overdue risk model: predict at order time whether an order will become 30+ days overdue.

Features use only facts dated at or before the order: the order's own columns, its account's
age and sex, the latest first-bureau score, scorecard run and credit-partner snapshot known at
order time (point-in-time joins).  The label is the current bad flag.  Training and scoring
periods are disjoint by order creation time; the fitted pipeline is saved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.identity import id_birth_date, id_gender
from ledgerlens.functions.money import freeze_rate
from ledgerlens.functions.normalize import strip_ws
from ledgerlens.operators.asof import as_of_latest
from ledgerlens.plans.analytics import bureau_score_at_order, distinct_orders, order_bad_flags
from ledgerlens.session import shared_dir
from ledgerlens.sources.tables import Sources

TRAIN_BEFORE = dt.datetime(2019, 1, 1)
SCORE_UNTIL = dt.datetime(2019, 5, 14)

NUMERIC = ["freeze_rate", "freeze_cash", "cash", "pre_installments_num", "pre_installments_total",
           "is_new_user", "long_rental", "age", "bureau_score", "bureau_expired", "has_bureau",
           "card_score", "card_credit", "card_used", "zm_face", "zm_risk", "has_zm", "male", "order_hour"]
CATEGORICAL = ["channel", "approval", "zm_grade", "zm_scope"]


def order_features(src: Sources) -> DataFrame:
    """One feature row per order, every fact dated at or before the order's creation."""
    o = distinct_orders(src).select("trade_no", "user_id", "dt_created", "channel_id", "order_type", "freeze_cash",
                                    "cash", "pre_installments_num", "pre_installments_total", "is_new_user_submmit",
                                    "approve_status")
    ud = src.user_details.where(F.col("id_user").isNotNull()).groupBy("id_user").agg(F.min("identi_card").alias("identi_card"))
    o = o.join(ud, o.user_id == ud.id_user, "left")
    birth = id_birth_date("identi_card")
    base = o.select(
        "trade_no", "user_id", "dt_created",
        F.coalesce(F.col("channel_id").cast("string"), F.lit("none")).alias("channel"),
        F.coalesce(F.upper(strip_ws("approve_status")), F.lit("UNKNOWN")).alias("approval"),
        freeze_rate().alias("freeze_rate"), F.col("freeze_cash").cast("double").alias("freeze_cash"),
        F.col("cash").cast("double").alias("cash"), F.col("pre_installments_num").cast("double").alias("pre_installments_num"),
        F.col("pre_installments_total").cast("double").alias("pre_installments_total"),
        (F.col("is_new_user_submmit") == 1).cast("double").alias("is_new_user"),
        (F.col("order_type") == 1).cast("double").alias("long_rental"),
        F.floor(F.datediff(F.to_date("dt_created"), birth) / 365).cast("double").alias("age"),
        (id_gender("identi_card") == "M").cast("double").alias("male"),
        F.hour("dt_created").cast("double").alias("order_hour"))
    bureau = bureau_score_at_order(src).select("trade_no", F.col("score").cast("double").alias("bureau_score"),
                                               F.col("is_expired").cast("double").alias("bureau_expired"),
                                               F.col("check_time").isNotNull().cast("double").alias("has_bureau"))
    acc = src.account_credit.select("user_id", "dt_created", "zm_grade", "zm_scope", "zm_face", "zm_risk")
    zm = as_of_latest(base.select("trade_no", "user_id", "dt_created"), acc, "user_id", "dt_created", "dt_created",
                      ["zm_grade", "zm_scope", "zm_face", "zm_risk"], [F.col("zm_grade")])
    zm = zm.select("trade_no", F.col("asof.zm_grade").alias("zm_grade"), F.col("asof.zm_scope").alias("zm_scope"),
                   F.col("asof.zm_face").cast("double").alias("zm_face"), F.col("asof.zm_risk").cast("double").alias("zm_risk"),
                   F.col("asof").isNotNull().cast("double").alias("has_zm"))
    persons = src.identity_map.select("user_id", "risk_user_id").distinct()
    op = base.select("trade_no", "user_id", "dt_created").join(persons, "user_id")
    cards = src.credit_checks.where(F.col("source") == "scorecard").select(
        "risk_user_id", "dt_created", "score", "evaluate_credit", "use_credit", "report_no")
    sc = as_of_latest(op, cards, "risk_user_id", "dt_created", "dt_created", ["score", "evaluate_credit", "use_credit"],
                      [F.col("report_no")])
    sc = sc.groupBy("trade_no").agg(F.max("asof.score").cast("double").alias("card_score"),
                                    F.max("asof.evaluate_credit").cast("double").alias("card_credit"),
                                    F.max("asof.use_credit").cast("double").alias("card_used"))
    return base.join(bureau, "trade_no", "left").join(zm, "trade_no", "left").join(sc, "trade_no", "left")


def labelled_orders(src: Sources) -> DataFrame:
    flags = order_bad_flags(src).select("trade_no", F.col("is_bad").cast("double").alias("label"))
    return order_features(src).join(flags, "trade_no")


def build_pipeline(seed: int = 7) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep").setStringOrderType("alphabetAsc")
                for c in CATEGORICAL]
    imputer = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_imp" for c in NUMERIC], strategy="median")
    assembler = VectorAssembler(inputCols=[f"{c}_imp" for c in NUMERIC] + [f"{c}_idx" for c in CATEGORICAL],
                                outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, stepSize=0.1, seed=seed,
                        maxBins=64)
    return Pipeline(stages=[*indexers, imputer, assembler, gbt])


def train_and_score(src: Sources, model_path: str, train_before: dt.datetime = TRAIN_BEFORE,
                    score_until: dt.datetime = SCORE_UNTIL) -> DataFrame:
    """Fit on orders created before ``train_before``, save the model, score the next period."""
    shared_dir(src.spark)
    data = labelled_orders(src).checkpoint(eager=True)
    train = data.where(F.col("dt_created") < F.lit(train_before))
    score = data.where((F.col("dt_created") >= F.lit(train_before)) & (F.col("dt_created") <= F.lit(score_until)))
    model = build_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(score)
    return scored.select("trade_no", vector_to_array("probability")[1].cast("double").alias("p_bad"))
