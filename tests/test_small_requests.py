"""A small request set takes the broadcast plan; its sections equal the whole-book rows of the
same orders (batch equals single), including orders whose account is unmapped or shared."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import sections as S
from ledgerlens.sources.tables import load_sources
from tests.helpers import assert_same, spark_rows

SECTIONS = ["order_profile", "repayment_schedule", "collection_calls", "approval_history", "application_history",
            "address_history", "credit_evaluation_history", "account_credit_profile", "bureau_a_scores",
            "bureau_b_scores", "risk_profile", "address_book_entries", "declared_contacts", "login_history"]


def _pick_requests(src):
    o = src.rental_orders
    im = src.identity_map
    unmapped = o.join(im, "user_id", "left_anti").select("trade_no").orderBy("trade_no").limit(2)
    multi = (im.groupBy("user_id").agg(F.countDistinct("risk_user_id").alias("n")).where("n > 1")
             .join(o, "user_id").select("trade_no").orderBy("trade_no").limit(2))
    plain = o.select("trade_no").orderBy(F.col("trade_no").desc()).limit(3)
    picked = [r[0] for r in unmapped.union(multi).union(plain).collect()]
    return picked + ["00000000000000000000", picked[0]]  # an unknown order and a repeated request


@pytest.mark.parametrize("name", SECTIONS)
def test_small_request_set_equals_book_rows(spark, odd_dir, name):
    src = load_sources(spark, odd_dir)
    picked = _pick_requests(src)
    subj = S.subjects(src, picked)
    assert S.is_small(subj)
    fn = getattr(S, name)
    if name in ("order_profile",):
        small = fn(src, picked, small=True)
    elif name in ("repayment_schedule", "collection_calls", "approval_history"):
        small = fn(src, picked, small=True)
    else:
        small = fn(src, picked, subj=subj, small=True)
    book = fn(src).where(F.col("request_trade_no").isin(picked))
    assert_same(spark_rows(small), spark_rows(book), name)
