"""Analytics checked against plain-Python recomputation where SQL cannot state them."""

from __future__ import annotations

import json
import os
import re
import unicodedata

import pandas as pd

from ledgerlens import jobs


def _read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def test_delivery_address_reuse(spark, odd_dir):
    da, ro, im = _read(odd_dir, "delivery_addresses"), _read(odd_dir, "rental_orders"), _read(odd_dir, "identity_map")
    acct = ro[["trade_no", "user_id"]].drop_duplicates()
    persons, orders = {}, {}
    for t, a in zip(da["trade_no"], da["address"]):
        if a is None or t is None:
            continue
        key = re.sub(r"\s+", "", unicodedata.normalize("NFKC", a))
        if not key:
            continue
        orders.setdefault(key, set()).add(t)
        for u in acct.loc[acct.trade_no == t, "user_id"]:
            persons.setdefault(key, set()).update(im.loc[im.user_id == u, "risk_user_id"])
    want = {(k, len(p), len(orders[k])) for k, p in persons.items() if len(p) >= 3}
    got = {(r.address_norm, r.n_persons, r.n_orders) for r in jobs.delivery_address_reuse(spark, odd_dir).collect()}
    assert got == want


def _strict(text):
    if text is None or not re.match(r"^\s*\{[\s\S]*\}\s*$", text):
        return None
    try:
        doc = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def test_blacklist_profile_hits(spark, odd_dir):
    rp, ro, im = _read(odd_dir, "risk_profiles"), _read(odd_dir, "rental_orders"), _read(odd_dir, "identity_map")
    rp = rp[rp.uid.notna()].copy()
    rp["_c"] = rp["content"].fillna("\U0010ffff")
    latest = rp.sort_values(["uid", "dt_created", "_c"], ascending=[True, False, True]).groupby("uid").head(1)
    fields = ["idcard_in_blacklist", "phone_in_blacklist", "in_p2p_blacklist", "in_court_blacklist", "in_bank_blacklist"]
    want = set()
    for uid, content in zip(latest.uid, latest.content):
        doc = _strict(content)
        group = doc.get("risk_blacklist") if doc else None
        if isinstance(group, str):
            group = _strict(group)
        if not isinstance(group, dict):
            continue
        hits = sum(1 for f in fields if group.get(f) is True or group.get(f) == "true")
        if hits:
            accounts = set(im.loc[im.risk_user_id == uid, "user_id"])
            n_orders = ro.loc[ro.user_id.isin(accounts), "trade_no"].nunique()
            want.add((int(uid), hits, int(n_orders)))
    got = {(r.risk_user_id, r.n_hits, r.n_orders) for r in jobs.blacklist_profile_hits(spark, odd_dir).collect()}
    assert got == want
