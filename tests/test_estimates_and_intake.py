"""Estimates within their stated error, reproducible sampling, and intake/extract jobs."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import analytics as AN
from ledgerlens.plans import approx as AP
from ledgerlens.plans.facts import current_instalments
from ledgerlens.plans.reference_sql import reference_sql
from ledgerlens.sources.tables import load_sources
from tests.helpers import assert_same, duck, duck_rows, spark_rows


@pytest.mark.parametrize("name", ["top_contact_phones", "order_book_intake", "risk_profile_intake"])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables)
    assert_same(spark_rows(df), duck_rows(duck(tables), reference_sql(name), df.columns), name)


def test_device_estimates_within_bounds(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    exact = (AN.login_devices(src.logins).select("user_id", "device_kind", "device_id").distinct()
             .groupBy("user_id").count())
    est = AP.approx_devices_per_account(src)
    rows = est.join(exact, "user_id", "left").collect()
    assert len(rows) == src.logins.select("user_id").distinct().count()
    for r in rows:
        n = r["count"] or 0
        if n <= 20:
            assert r.est_devices == n, r
        else:
            assert abs(r.est_devices - n) <= round(0.05 * n), r


def test_quantiles_rank_error(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    got = {r.channel_name: r for r in AP.overdue_days_quantiles(src).collect()}
    cur = current_instalments(src).where("is_finished = 0 AND overdue_days > 0")
    o = AN.distinct_orders(src).select("trade_no", "channel_id")
    vals = cur.join(o, cur.main_trade_no == o.trade_no).select("channel_id", "overdue_days").toPandas()
    from ledgerlens.functions.codes import CHANNEL_LABELS, MINI_PROGRAM_CHANNELS, MINI_PROGRAM_LABEL, OTHER_CHANNEL_LABEL

    def label(c):
        if c in CHANNEL_LABELS:
            return CHANNEL_LABELS[c]
        return MINI_PROGRAM_LABEL if c in MINI_PROGRAM_CHANNELS else OTHER_CHANNEL_LABEL

    vals["channel_name"] = [label(None if (isinstance(c, float) and math.isnan(c)) else int(c)) for c in vals.channel_id]
    for ch, g in vals.groupby("channel_name"):
        v = np.sort(g.overdue_days.to_numpy())
        n = len(v)
        r = got[ch]
        assert r.n_values == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = max(1, math.ceil(q * n))
            lo, hi = np.searchsorted(v, est, "left") + 1, np.searchsorted(v, est, "right")
            assert est in v
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (ch, q, est)


def test_audit_sample_reproducible_and_sized(spark, sf_small):
    src = load_sources(spark, sf_small)
    a = {r.trade_no for r in AP.audit_order_sample(src, seed=7).collect()}
    shuffled = load_sources(spark, sf_small, rental_orders=src.rental_orders.repartition(5, "user_id"))
    b = {r.trade_no for r in AP.audit_order_sample(shuffled, seed=7).collect()}
    assert a == b
    assert a != {r.trade_no for r in AP.audit_order_sample(src, seed=8).collect()}
    sample = AP.audit_order_sample(src, seed=7).groupBy("channel_name").count().collect()
    totals = {r.channel_name: r["count"] for r in AN.distinct_orders(src).select(
        F.col("channel_id")).groupBy(__import__("ledgerlens.functions.codes", fromlist=["x"]).decode_channel("channel_id")
        .alias("channel_name")).count().collect()}
    for r in sample:
        n = totals[r.channel_name]
        assert abs(r["count"] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
