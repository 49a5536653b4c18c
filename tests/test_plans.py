"""Physical-plan checks of the dossier sections over the whole book.

No section may contain a cartesian or nested-loop join, a single-partition exchange (an
unpartitioned window or sort) or Python evaluation, and source filters must reach the scans.
"""

from __future__ import annotations

import pytest

from ledgerlens.plans import sections as S
from ledgerlens.sources.tables import load_sources

SECTIONS = ["order_profile", "repayment_schedule", "collection_calls", "approval_history", "application_history",
            "address_history", "credit_evaluation_history", "account_credit_profile", "bureau_a_scores",
            "bureau_b_scores", "risk_profile", "address_book_entries", "declared_contacts", "login_history"]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()  # adaptive plans show their final form
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SECTIONS)
def test_section_plan_shape(spark, sf_small, name):
    plan = _plan(getattr(S, name)(load_sources(spark, sf_small)))
    for bad in FORBIDDEN:
        assert bad not in plan, (name, bad)


def test_source_filters_reach_the_scan(spark, sf_small):
    plan = _plan(S.bureau_a_scores(load_sources(spark, sf_small)))
    assert "EqualTo(source,bureau_a)" in plan
    plan = _plan(S.collection_calls(load_sources(spark, sf_small)))
    assert "EqualTo(kind,call)" in plan


ANALYTICS = ["identity_conflicts", "multi_account_persons", "shared_phone_accounts", "shared_id_card_accounts",
             "shared_device_accounts", "login_province_spread", "contact_registered_overlap", "person_order_velocity",
             "blacklist_profile_hits", "overdue_vintage_by_channel", "collection_agent_daily", "calls_after_payoff",
             "approval_mix_by_channel", "status_by_month", "sku_demand_monthly", "deposit_coverage_by_channel",
             "bureau_score_at_order", "overdue_by_bureau_band", "credit_utilization_latest", "account_risk_snapshot"]


@pytest.mark.parametrize("name", ANALYTICS)
def test_analytics_plan_shape(spark, sf_small, name):
    from ledgerlens.plans import analytics as AN

    plan = _plan(getattr(AN, name)(load_sources(spark, sf_small)))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition", "BatchEvalPython"):
        assert bad not in plan, (name, bad)


def test_score_drift_reads_the_records_once(spark, sf_tiny):
    from ledgerlens.plans.monitoring import score_drift

    plan = _plan(score_drift(load_sources(spark, sf_tiny)))
    assert "FileScan" not in plan
