"""How orders turned out: movements between stages of arrears, the effect of collection calls, and
how well each risk score told later bad orders from good ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.profile_json import with_profile_fields
from ledgerlens.operators.asof import as_of_latest
from ledgerlens.plans.analytics import collection_calls_distinct, distinct_orders, order_bad_flags, person_accounts
from ledgerlens.plans.facts import current_instalments
from ledgerlens.sources.tables import Sources

PERSON_SCORES = ("scorecard", "bureau_a", "bureau_b", "profile")
SCORES = (*PERSON_SCORES, "partner")
LAST_MONTH_END = dt.date(2019, 6, 30)
NUMBER = r"^\s*[-+]?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\s*$"


def _arrears_state(days: Column) -> Column:
    return (F.when(days <= 0, "current").when(days <= 30, "1-30").when(days <= 60, "31-60")
            .when(days <= 90, "61-90").otherwise("91+"))


def delinquency_roll_rates(src: Sources, last_month_end: dt.date = LAST_MONTH_END) -> DataFrame:
    """Where the orders of each stage of arrears stand one month end later.

    An order's stage is given by its longest-overdue unpaid instalment.  Every instalment is
    listed once for each month end at which it is unpaid, so the work grows with the repayment
    history and each order is looked at by itself.
    """
    order = Window.partitionBy("main_trade_no")
    last = F.trunc(F.add_months(F.lit(last_month_end), 1), "month")
    # An instalment paid within a month is last unpaid at the end of the month before.
    until = F.when(F.col("is_finished") == 0, last).when(
        F.col("finished_time").isNotNull(),
        F.least(last, F.add_months(F.trunc(F.col("finished_time").cast("date"), "month"), -1)))
    unpaid = (current_instalments(src)
              .select("main_trade_no", "debit_date", until.alias("until"),
                      F.trunc(F.min("debit_date").over(order), "month").alias("since"))
              .where("since <= until")
              .select("main_trade_no", "debit_date",
                      F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    states = (unpaid.groupBy("main_trade_no", "month").agg(F.min("debit_date").alias("oldest"))
              .select("main_trade_no", F.last_day("month").alias("month_end"),
                      _arrears_state(F.datediff(F.last_day("month"), "oldest")).alias("from_state")))
    # An order without an unpaid instalment at the next month end is paid.
    following = F.lead("from_state").over(order.orderBy("month_end"))
    moves = (states.withColumn("to_state", F.coalesce(following, F.lit("paid")))
             .where(F.col("month_end") <= F.lit(last_month_end))
             .groupBy("month_end", "from_state", "to_state").agg(F.count(F.lit(1)).alias("n_orders")))
    total = F.sum("n_orders").over(Window.partitionBy("month_end", "from_state"))
    return moves.withColumn("share", (F.col("n_orders") / total).cast("double"))


def collection_call_effect(src: Sources, days: int = 7) -> DataFrame:
    """Per agent and week: overdue orders called, and those that paid within ``days`` of a call."""
    calls = collection_calls_distinct(src).select("trade_no", "staff_name", "note_time").distinct()
    plan = current_instalments(src).select(F.col("main_trade_no").alias("trade_no"), "debit_date", "is_finished", "finished_time")
    later = F.col("finished_time") > F.col("note_time")
    overdue = (F.col("debit_date") < F.to_date("note_time")) & ((F.col("is_finished") == 0) | later)
    paid = (F.col("is_finished") == 1) & later & (F.col("finished_time") <= F.col("note_time") + F.expr(f"INTERVAL {days} DAYS"))
    flag = lambda condition: F.max(F.coalesce(condition, F.lit(False)))
    per_call = (calls.join(plan, "trade_no").groupBy("trade_no", "staff_name", "note_time")
                .agg(flag(overdue).alias("overdue"), flag(paid).alias("paid")).where("overdue"))
    week = F.date_trunc("week", "note_time").cast("date")
    per_order = per_call.groupBy("staff_name", week.alias("week_start"), "trade_no").agg(F.max("paid").alias("paid"))
    found = per_order.groupBy("staff_name", "week_start").agg(F.count(F.lit(1)).alias("n_orders"),
                                                             F.count(F.when(F.col("paid"), 1)).alias("n_paid"))
    return found.withColumn("paid_share", (F.col("n_paid") / F.col("n_orders")).cast("double"))


def score_records(src: Sources) -> DataFrame:
    """All risk scores on file: ``score_name``, ``owner`` (person, or account for ``partner``), ``scored_at``, ``score``."""
    checks = src.credit_checks.where(F.col("source").isin("scorecard", "bureau_a", "bureau_b")).select(
        F.col("source").alias("score_name"), F.col("risk_user_id").alias("owner"), F.col("dt_created").alias("scored_at"),
        F.col("score").cast("double").alias("score"))
    profiles = with_profile_fields(src.risk_profiles, "content", ["uid", "dt_created"], ["sn_score"]).select(
        F.lit("profile").alias("score_name"), F.col("uid").alias("owner"), F.col("dt_created").alias("scored_at"),
        F.when(F.col("sn_score").rlike(NUMBER), F.col("sn_score").try_cast("double")).alias("score"))
    partner = src.account_credit.select(
        F.lit("partner").alias("score_name"), F.col("user_id").alias("owner"), F.col("dt_created").alias("scored_at"),
        F.regexp_extract("zm_scope", "[0-9]+", 0).try_cast("double").alias("score"))
    return checks.unionByName(profiles).unionByName(partner)


def risk_score_comparison(src: Sources) -> DataFrame:
    """Coverage and AUC of every risk score, as known when each order was placed.

    Each order takes the latest record of its persons (or account) up to its own time.  The AUC
    comes from counts per distinct score, so no good order is ever paired with a bad one.
    """
    orders = distinct_orders(src).select("trade_no", "user_id", "dt_created").join(order_bad_flags(src), "trade_no")
    by_person = (orders.join(person_accounts(src), "user_id")
                 .select("trade_no", "is_bad", "dt_created", F.col("risk_user_id").alias("owner"),
                         F.explode(F.array(*map(F.lit, PERSON_SCORES))).alias("score_name")))
    by_account = orders.select("trade_no", "is_bad", "dt_created", F.col("user_id").alias("owner"), F.lit("partner").alias("score_name"))
    keyed = lambda frame: frame.withColumn("key", F.concat_ws(":", "score_name", "owner"))
    found = as_of_latest(keyed(by_person.unionByName(by_account)), keyed(score_records(src).where("owner IS NOT NULL")),
                         "key", "dt_created", "scored_at", ["score"], [F.col("score")])
    # Of an order's several persons the latest record counts, then the smallest score.
    score = F.col("asof.score")
    known = (found.groupBy("score_name", "trade_no", "is_bad")
             .agg(F.max_by(score, F.struct(F.col("asof.asof_time"), score.isNotNull(), -score)).alias("score"))
             .where("score IS NOT NULL"))
    counts = known.groupBy("score_name", "score").agg(F.count(F.when(~F.col("is_bad"), 1)).alias("good"),
                                                      F.count(F.when(F.col("is_bad"), 1)).alias("bad"))
    lower = Window.partitionBy("score_name").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("good").cast("double") * (F.coalesce(F.sum("bad").over(lower), F.lit(0)) + F.col("bad") / 2)
    totals = counts.withColumn("wins", wins).groupBy("score_name").agg(
        F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"), F.sum("wins").alias("wins"))
    names = src.spark.createDataFrame([(name,) for name in SCORES], "score_name string")
    asked = (orders.select(F.explode(F.array(*map(F.lit, SCORES))).alias("score_name"))
             .groupBy("score_name").agg(F.count(F.lit(1)).alias("n_all")))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return (names.join(asked, "score_name", "left").join(totals, "score_name", "left")
            .select("score_name", (zero("n_good") + zero("n_bad")).alias("n_scored"), zero("n_bad").alias("n_bad"),
                    F.try_divide(zero("n_good") + zero("n_bad"), "n_all").cast("double").alias("coverage"),
                    F.try_divide("wins", F.col("n_good").cast("double") * F.col("n_bad")).alias("auc")))
