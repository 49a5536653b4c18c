"""Portfolio and fraud analytics equal their reference SQL, row for row."""

from __future__ import annotations

import pytest

from ledgerlens import jobs
from ledgerlens.plans.reference_sql import reference_sql
from tests.helpers import assert_same, duck, duck_rows, spark_rows

ANALYTICS = [
    "identity_conflicts", "multi_account_persons", "shared_phone_accounts", "shared_id_card_accounts",
    "shared_device_accounts", "login_province_spread", "contact_registered_overlap", "person_order_velocity",
    "overdue_vintage_by_channel", "collection_agent_daily", "calls_after_payoff", "approval_mix_by_channel",
    "status_by_month", "sku_demand_monthly", "deposit_coverage_by_channel", "bureau_score_at_order",
    "overdue_by_bureau_band", "credit_utilization_latest", "overdue_collection_queue",
    "delinquency_roll_rates", "collection_call_effect", "risk_score_comparison", "profile_identity_check",
    "store_reconciliation", "score_drift",
]


@pytest.mark.parametrize("name", ANALYTICS)
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_analytics_match_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables)
    got = spark_rows(df)
    want = duck_rows(duck(tables), reference_sql(name), df.columns)
    assert_same(got, want, name)
