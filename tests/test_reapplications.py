"""Approvals under another account after a rejection, against a search through all pairs of orders."""

from __future__ import annotations

import pytest

from ledgerlens.plans.analytics import approval, distinct_orders, order_bad_flags
from ledgerlens.plans.monitoring import reapplied_after_rejection
from ledgerlens.plans.networks import linked_account_clusters
from ledgerlens.sources.tables import load_sources


def _search(src):
    clusters = {r.user_id: r.cluster_id for r in linked_account_clusters(src).collect()}
    bad = {r.trade_no: r.is_bad for r in order_bad_flags(src).collect()}
    applicants = {}
    for r in distinct_orders(src).withColumn("approval", approval()).collect():
        applicants.setdefault(clusters[r.user_id], []).append(r)
    found = set()
    for orders in applicants.values():
        for r in orders:
            later = [(o.dt_created, o.trade_no, o.user_id) for o in orders
                     if r.approval == "REJECT" and o.approval == "PASS" and o.dt_created > r.dt_created and o.user_id != r.user_id]
            if later:
                at, number, account = min(later)
                found.add((r.trade_no, number, account, (at - r.dt_created).days, bad.get(number)))
    return found


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_equals_a_search_through_all_pairs(spark, request, folder):
    src = load_sources(spark, request.getfixturevalue(folder))
    rows = [tuple(r) for r in reapplied_after_rejection(src).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _search(src)


def test_own_account_and_equal_times_do_not_count(spark, odd_dir):
    # Made-up orders of one person with accounts 1 and 2.
    rows = [("r1", 1, 1, "REJECT"), ("p1", 1, 2, "PASS"), ("p2", 1, 3, "PASS"), ("p3", 2, 3, " pass "), ("r2", 1, 3, "reject"),
            ("r3", 2, 2, "REJECT"), ("p4", 2, 5, "PASS"), ("r4", 2, 4, "REJECT")]
    orders = spark.createDataFrame(rows, "trade_no string, user_id long, day int, approve_status string").selectExpr(
        "trade_no", "user_id", "make_timestamp_ntz(2019, 1, day, 0, 0, 0) AS dt_created", "approve_status")
    people = spark.createDataFrame([(1, 9), (2, 9)], "user_id long, risk_user_id long")
    found = reapplied_after_rejection(load_sources(spark, odd_dir, rental_orders=orders, identity_map=people)).collect()
    assert {r.trade_no: (r.next_trade_no, r.days_between) for r in found} == {"r1": ("p3", 2), "r2": ("p4", 2), "r3": ("p2", 1)}
