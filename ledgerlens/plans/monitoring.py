"""Checks on the stores and scores behind the dossier, and on applicants who come back after a rejection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.plans.analytics import approval, distinct_orders, order_bad_flags
from ledgerlens.plans.facts import current_instalments
from ledgerlens.plans.networks import linked_account_clusters
from ledgerlens.plans.outcomes import score_records
from ledgerlens.session import shared_dir
from ledgerlens.sources.tables import Sources

OVERDUE_STATUS = (30, 31)
BASE_YEAR = 2017
CLASSES = 10
LEAST_SHARE = 0.0001


def store_reconciliation(src: Sources) -> DataFrame:
    """Orders on which the order book and the repayment store disagree, one row per order and finding.

    ``unknown_order``: instalments of an order that the book lacks.  ``no_instalments``: approved with
    instalments, but none stored.  ``wrong_instalments``: not numbered from 1 to the agreed number.
    ``status_only_overdue`` and ``repayment_only_overdue``: only one store calls the order overdue.
    """
    overdue = (F.col("is_finished") == 0) & (F.col("overdue_days") > 0)
    number = F.col("installment")
    stored = current_instalments(src).groupBy(F.col("main_trade_no").alias("trade_no")).agg(
        F.count(F.lit(1)).alias("n_instalments"), F.count(F.when(overdue, 1)).alias("n_overdue"),
        F.countDistinct(number).alias("n_numbers"), F.min(number).alias("first"), F.max(number).alias("last"))
    book = distinct_orders(src).select("trade_no", approval().alias("approval"), "status",
                                       F.col("pre_installments_num").alias("agreed"), F.lit(True).alias("known"))
    both = book.join(stored, "trade_no", "full").fillna(0, ["n_instalments", "n_overdue"]).fillna(False, ["known"])
    known, some, late = F.col("known"), F.col("n_instalments") > 0, F.col("n_overdue") > 0
    numbered = ((F.col("n_instalments") == F.col("agreed")) & (F.col("n_numbers") == F.col("agreed"))
                & (F.col("first") == 1) & (F.col("last") == F.col("agreed")))
    status_late = F.col("status").isin(*OVERDUE_STATUS)
    findings = {"unknown_order": ~known, "no_instalments": known & (F.col("approval") == "PASS") & (F.col("agreed") > 0) & ~some,
                "wrong_instalments": known & some & ~numbered, "status_only_overdue": known & status_late & ~late,
                "repayment_only_overdue": known & ~status_late & late}
    return (both.select("trade_no", F.explode(F.array_compact(F.array(*(F.when(holds, name) for name, holds in findings.items()))))
                        .alias("finding"), "n_instalments", "n_overdue"))


def score_drift(src: Sources) -> DataFrame:
    """How far each month's risk scores have moved from those of 2017 (population stability index).

    The scores of 2017 are cut into ten classes of about equal size.  Scores are counted by value
    first, so what is sorted grows with the number of different scores, not of records.  The counts
    are kept, so each profile is parsed once.
    """
    shared_dir(src.spark)
    once = Sources(src.spark, overrides={name: src[name].distinct() for name in ("credit_checks", "risk_profiles", "account_credit")})
    month = F.date_format("scored_at", "yyyy-MM")
    period = F.when(F.year("scored_at") == BASE_YEAR, "base").when(F.year("scored_at") > BASE_YEAR, month)
    finite = F.when(F.abs("score") < float("inf"), F.col("score"))
    counts = (score_records(once).select("score_name", period.alias("month"), finite.alias("score")).where("month IS NOT NULL")
              .groupBy("score_name", "month", "score").agg(F.count(F.lit(1)).alias("n"))).checkpoint()

    by_name = Window.partitionBy("score_name")
    upto = F.sum("n").over(by_name.orderBy("score"))
    ranked = counts.where("month = 'base' AND score IS NOT NULL").select("score_name", "score", upto.alias("upto"),
                                                                         F.sum("n").over(by_name).alias("total"))
    cuts = ranked.groupBy("score_name").agg(F.array(*(
        F.min(F.when(F.col("upto") * CLASSES >= F.col("total") * k, F.col("score"))) for k in range(1, CLASSES))).alias("cuts"))
    place = F.size(F.filter("cuts", lambda cut: cut < F.col("score")))
    in_class = [F.coalesce(F.sum(F.when(F.col("score").isNotNull() & (place == k), F.col("n"))), F.lit(0)) for k in range(CLASSES)]
    months = counts.join(F.broadcast(cuts), "score_name", "left").groupBy("score_name", "month").agg(
        F.sum("n").alias("n_records"), F.coalesce(F.sum(F.when(F.col("score").isNotNull(), F.col("n"))), F.lit(0)).alias("n_scored"),
        F.array(*in_class).alias("classes"))
    base = months.where("month = 'base'").select("score_name", F.col("classes").alias("base"), F.col("n_scored").alias("n_base"))
    share = lambda n, total: F.greatest(n / total, F.lit(LEAST_SHARE))
    parts = F.zip_with("classes", "base", lambda n, m: (share(n, F.col("n_scored")) - share(m, F.col("n_base")))
                       * F.ln(share(n, F.col("n_scored")) / share(m, F.col("n_base"))))
    psi = F.when((F.col("n_scored") > 0) & (F.col("n_base") > 0), F.aggregate(parts, F.lit(0.0), lambda total, part: total + part))
    return (months.where("month <> 'base'").join(F.broadcast(base), "score_name", "left")
            .select("score_name", "month", "n_records", (1 - F.col("n_scored") / F.col("n_records")).alias("missing_share"),
                    psi.alias("psi")))


def reapplied_after_rejection(src: Sources) -> DataFrame:
    """Rejected orders whose applicant was later approved under another account, with the first such approval.

    An applicant's accounts are those linked by person, phone or national ID.  Each approval knows the
    next one of another account, so a rejected order looks at the first approval after it and, if that
    is its own account's, at the one that follows: no order is paired with all others.
    """
    orders = (distinct_orders(src).select("trade_no", "user_id", "dt_created", approval().alias("approval"))
              .where("approval IN ('PASS', 'REJECT')").join(linked_account_clusters(src).select("user_id", "cluster_id"), "user_id"))
    order = F.struct("dt_created", "trade_no", "user_id")
    same = Window.partitionBy("cluster_id", "approval")
    # An approval that starts a run of one account's approvals.
    starts = F.col("user_id") != F.lag("user_id").over(same.orderBy("dt_created", "trade_no"))
    later = same.orderBy(F.desc("dt_created"), F.desc("trade_no")).rowsBetween(Window.unboundedPreceding, -1)
    linked = (orders.withColumn("start", F.when(starts, order))
              .withColumn("other", F.min("start").over(later)))
    after = Window.partitionBy("cluster_id").orderBy(F.desc(F.unix_micros(F.col("dt_created").cast("timestamp")))).rangeBetween(
        Window.unboundedPreceding, -1)
    passed = F.when(F.col("approval") == "PASS", F.struct("dt_created", "trade_no", "user_id", "other"))
    found = linked.withColumn("first", F.min(passed).over(after)).where("approval = 'REJECT'")
    following = F.when(F.col("first.user_id") != F.col("user_id"), F.struct("first.dt_created", "first.trade_no", "first.user_id")
                       ).otherwise(F.col("first.other"))
    return (found.withColumn("next", following).where("next IS NOT NULL")
            .select("trade_no", F.col("next.trade_no").alias("next_trade_no"), F.col("next.user_id").alias("next_user_id"),
                    F.expr("timestampdiff(DAY, dt_created, next.dt_created)").cast("int").alias("days_between"))
            .join(order_bad_flags(src).withColumnsRenamed({"trade_no": "next_trade_no", "is_bad": "next_is_bad"}), "next_trade_no", "left")
            .select("trade_no", "next_trade_no", "next_user_id", "days_between", "next_is_bad"))
