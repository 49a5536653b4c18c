"""Removal of expired customers, against plain sets of accounts, persons and orders."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from ledgerlens.plans.retention import remove_expired_customers
from ledgerlens.sources.tables import SCHEMAS, load_sources

SINCE = dt.datetime(2018, 8, 14)


def _expected(folder):
    tables = {name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist() for name in SCHEMAS}
    versions = {}
    for row in tables["pay_plan"]:
        if row["id"] is not None and (row["id"] not in versions or row["dt_updated"] > versions[row["id"]]["dt_updated"]):
            versions[row["id"]] = row
    unpaid = {r["main_trade_no"] for r in versions.values() if r["is_delete"] != 1 and r["is_finished"] == 0}
    active = {r["user_id"] for r in tables["rental_orders"] if r["dt_created"] >= SINCE or r["trade_no"] in unpaid}
    active |= {r["user_id"] for r in tables["logins"] if r["dt_created"] >= SINCE}
    persons = {r["risk_user_id"] for r in tables["credit_checks"] if r["dt_created"] >= SINCE}
    persons |= {r["uid"] for r in tables["risk_profiles"] if r["dt_created"] >= SINCE}
    persons |= {r["risk_user_id"] for r in tables["identity_map"] if r["user_id"] in active}
    active |= {r["user_id"] for r in tables["identity_map"] if r["risk_user_id"] in persons}
    account_of = {r["trade_no"]: r["user_id"] for r in tables["rental_orders"]}

    def stays(name, row):
        if name == "skus":
            return True
        if name in ("delivery_addresses", "pay_plan", "order_notes"):
            order = row.get("trade_no", row.get("main_trade_no"))
            return order not in account_of or account_of[order] in active
        account = row.get("id_user") if name == "user_details" else row.get("user_id")
        person = row.get("uid", row.get("risk_user_id"))
        return (account is None or account in active) and (person is None or person in persons)

    return {name: (sum(stays(name, r) for r in rows), sum(not stays(name, r) for r in rows)) for name, rows in tables.items()}


def test_what_expired_customers_leave_behind(spark, odd_dir, tmp_dir):
    found = remove_expired_customers(load_sources(spark, odd_dir), f"{tmp_dir}/once").collect()
    counts = {r.table_name: (r.n_kept, r.n_removed) for r in found}
    assert counts == _expected(odd_dir) and sum(removed for _, removed in counts.values()) > 0
    again = remove_expired_customers(load_sources(spark, f"{tmp_dir}/once"), f"{tmp_dir}/twice").collect()
    assert {r.table_name: (r.n_kept, r.n_removed) for r in again} == {name: (kept, 0) for name, (kept, _) in counts.items()}
