"""Defaulter screening against loops over all pairs of orders."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import defaulters
from ledgerlens.plans.defaulters import known_defaulter_screening
from ledgerlens.sources.tables import load_sources


def _phone(text):
    digits = re.sub("[^0-9]", "", text or "")
    return digits[2:] if len(digits) == 13 and digits.startswith("86") else digits


def _read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet")).astype(object).where(lambda x: x.notna(), None)


def _details(folder):
    """Customer details in which many accounts share a phone or national ID, made up from the real ones."""
    details = _read(folder, "user_details")
    details["regphone"] = [f"+86 1380000{int(phone[-3:]) % 400:04d}" if i % 2 else phone for i, phone in enumerate(details.regphone)]
    details["identi_card"] = [card and f" {card[-3:]}x " for card in details.identi_card]
    return details


def _expected(folder):
    read = lambda name: _details(folder) if name == "user_details" else _read(folder, name)
    orders = {o.trade_no: o for o in read("rental_orders").itertuples()}
    owned = defaultdict(set)  # (kind, account or order) -> values
    for row in read("identity_map").itertuples():
        owned["person", row.user_id].add(row.risk_user_id)
    for row in read("user_details").itertuples():
        owned["phone", row.id_user].add(_phone(row.regphone))
        owned["id_card", row.id_user].add((row.identi_card or "").strip().upper())
    for row in read("delivery_addresses").itertuples():
        owned["address", row.trade_no].add(re.sub(r"\s+", "", unicodedata.normalize("NFKC", row.address or "")))
    first = {}
    for row in read("logins").itertuples():
        for kind in ("android_id", "imei", "idfa"):
            value = (getattr(row, kind) or "").strip()
            if value and not (kind == "idfa" and re.fullmatch("[0-]+", value)):
                key = row.user_id, (kind, value)
                first[key] = min(first.get(key, row.dt_created), row.dt_created)
                owned["device", row.user_id].add((kind, value))
    plan = read("pay_plan").sort_values(["id", "dt_updated"]).drop_duplicates("id", keep="last")
    spans = defaultdict(list)
    for row in plan[plan.is_delete == 0].itertuples():
        until = pd.Timestamp.max if row.is_finished == 0 else row.finished_time
        since = pd.Timestamp(row.debit_date) + dt.timedelta(days=30)
        if row.main_trade_no in orders and until is not None and until > since:
            spans[row.main_trade_no].append((since, until))
    out = set()
    for o in orders.values():
        late = [orders[t] for t, s in spans.items() if orders[t].dt_created < o.dt_created
                and any(a <= o.dt_created < b for a, b in s)]
        for kind in ("person", "phone", "id_card", "address", "device"):
            owner = (lambda x: x.trade_no) if kind == "address" else (lambda x: x.user_id)
            values = lambda x: {v for v in owned[kind, owner(x)] if v and (
                kind != "device" or first[x.user_id, v] <= o.dt_created)}
            mine = values(o)
            hits = [d for d in late if mine & values(d) and (kind == "person" or d.user_id != o.user_id)
                    or kind == "person" and d.user_id == o.user_id]
            if hits:
                latest = min(hits, key=lambda d: (-d.dt_created.value, d.trade_no))
                out.add((o.trade_no, kind, len(hits), latest.trade_no))
    return out


@pytest.fixture(scope="module")
def expected(odd_dir):
    return _expected(odd_dir)


@pytest.fixture()
def sources(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    rows = [tuple(row) for row in _details(odd_dir)[src.user_details.columns].itertuples(index=False)]
    return load_sources(spark, odd_dir, user_details=spark.createDataFrame(rows, src.user_details.schema))


@pytest.mark.parametrize(("paired", "block", "scanned"), [(1000, 32768, 100_000), (0, 64, 3), (2, 32768, 10)])
def test_equals_loops_over_all_pairs(sources, expected, monkeypatch, paired, block, scanned):
    """With few pairs allowed, all links or the larger ones are scanned, in several blocks and parts."""
    monkeypatch.setattr(defaulters, "PAIRED_DEFAULTS", paired)
    monkeypatch.setattr(defaulters, "SCANNED_ORDERS", scanned)
    monkeypatch.setattr(defaulters, "BLOCK", block)
    found = known_defaulter_screening(sources)
    assert {tuple(r) for r in found.collect()} == expected
    assert {kind for _, kind, _, _ in expected} == {"person", "phone", "id_card", "address", "device"}


def test_later_orders_and_logins_change_nothing(spark, odd_dir, sources, expected):
    before = F.col("dt_created") < F.lit(dt.datetime(2018, 12, 1))
    early = load_sources(spark, odd_dir, user_details=sources.user_details, logins=sources.logins.where(before),
                         rental_orders=sources.rental_orders.where(before))
    kept = {r.trade_no for r in early.rental_orders.collect()}
    found = known_defaulter_screening(early)
    assert {tuple(r) for r in found.collect()} == {row for row in expected if row[0] in kept}
