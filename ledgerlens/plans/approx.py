"""Cheap estimates at full scale: distinct devices, overdue-day quantiles, the most listed
contact phones and a reproducible audit sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import decode_channel
from ledgerlens.functions.normalize import phone_norm
from ledgerlens.plans.analytics import distinct_orders, login_devices
from ledgerlens.plans.facts import current_instalments
from ledgerlens.sources.tables import Sources

# HLL sketch size: 2^14 buckets keep the relative error near 0.8%; small sets stay in the
# sketch's exact list mode.
HLL_LG_K = 14


def approx_devices_per_account(src: Sources, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct login devices per account from mergeable HLL sketches (0 when none)."""
    accounts = src.logins.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    d = login_devices(src.logins).select("user_id", F.concat_ws(":", "device_kind", "device_id").alias("device"))
    est = d.groupBy("user_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("device", lg_k)).alias("est"))
    return (accounts.join(est, "user_id", "left")
            .select("user_id", F.coalesce(F.round("est"), F.lit(0)).cast("bigint").alias("est_devices")))


def overdue_days_quantiles(src: Sources, accuracy: int = 1000) -> DataFrame:
    """Approximate median, p90 and p99 of overdue days of unpaid overdue instalments per channel.

    ``percentile_approx`` keeps a bounded summary per channel (rank error about 1/accuracy of n).
    """
    cur = current_instalments(src).where((F.col("is_finished") == 0) & (F.col("overdue_days") > 0))
    o = distinct_orders(src).select("trade_no", decode_channel("channel_id").alias("channel_name"))
    v = cur.join(o, cur.main_trade_no == o.trade_no).select("channel_name", "overdue_days")
    q = v.groupBy("channel_name").agg(F.count(F.lit(1)).alias("n_values"),
                                      F.percentile_approx("overdue_days", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("channel_name", "n_values", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def top_contact_phones(src: Sources, k: int = 100) -> DataFrame:
    """The ``k`` contact phones listed by the most persons.

    Counts are exact: distinct (person, phone) pairs are pre-aggregated map-side, counted per
    phone, and the top ``k`` is taken with a per-partition top-k merged once (no global sort).
    """
    pairs = src.phone_contacts.select("risk_user_id", phone_norm("contact_phone").alias("phone")).where(
        F.col("phone").isNotNull() & F.col("risk_user_id").isNotNull()).distinct()
    counts = pairs.groupBy("phone").agg(F.count(F.lit(1)).alias("est_persons"))
    top = counts.orderBy(F.col("est_persons").desc(), F.col("phone").asc()).limit(k)
    w = Window.orderBy(F.col("est_persons").desc(), F.col("phone").asc())
    return top.select("phone", "est_persons", F.row_number().over(w).alias("rank"))


def audit_order_sample(src: Sources, seed: int = 20190814, fraction: float = 0.01) -> DataFrame:
    """A reproducible per-order Bernoulli sample: the choice hashes only the order number and seed."""
    scale = 1_000_000
    o = distinct_orders(src).select("trade_no", decode_channel("channel_id").alias("channel_name"))
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("trade_no")), F.lit(scale))
    return o.where(u < F.lit(int(round(fraction * scale))))
