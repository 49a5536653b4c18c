"""Graph jobs against plain-Python union-find, set algebra and power iteration."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pandas as pd

from ledgerlens import jobs
from ledgerlens.operators.graph import connected_components, pagerank
from ledgerlens.plans import networks as NW
from ledgerlens.sources.tables import load_sources


def _read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _phone(p):
    if p is None:
        return None
    d = re.sub(r"[^0-9]", "", p)
    if len(d) == 13 and d.startswith("86"):
        d = d[2:]
    return d or None


class _UF:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def _components(nodes, groups):
    uf = _UF()
    for n in nodes:
        uf.find(n)
    for members in groups:
        members = list(members)
        for m in members[1:]:
            uf.union(members[0], m)
    comp = {}
    for n in nodes:
        comp.setdefault(uf.find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in comp.values() for n in ms}


def test_linked_account_clusters(spark, odd_dir):
    ro, im, ud = _read(odd_dir, "rental_orders"), _read(odd_dir, "identity_map"), _read(odd_dir, "user_details")
    nodes = set(ro.user_id.dropna()) | set(im.user_id.dropna()) | set(ud.id_user.dropna())
    groups = {}
    for u, p in zip(im.user_id, im.risk_user_id):
        groups.setdefault(("p", p), set()).add(u)
    for u, ph, card in zip(ud.id_user, ud.regphone, ud.identi_card):
        if pd.isna(u):
            continue
        if _phone(ph):
            groups.setdefault(("t", _phone(ph)), set()).add(u)
        if card is not None and card.strip().upper():
            groups.setdefault(("c", card.strip().upper()), set()).add(u)
    want = _components(nodes, groups.values())
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in jobs.linked_account_clusters(spark, odd_dir).collect()}
    assert got == want


def test_device_account_components(spark, odd_dir):
    lg = _read(odd_dir, "logins")
    groups = {}
    for row in lg.itertuples():
        for kind, val in (("android", row.android_id), ("imei", row.imei), ("idfa", row.idfa)):
            v = val.strip() if isinstance(val, str) else None
            if not v or (kind == "idfa" and re.fullmatch(r"[0-]+", v)):
                continue
            groups.setdefault((kind, v), set()).add(row.user_id)
    nodes = {u for g in groups.values() for u in g}
    want = {n: c for n, c in _components(nodes, groups.values()).items() if c[1] >= 2}
    got = {r.user_id: (r.component_id, r.component_size) for r in jobs.device_account_components(spark, odd_dir).collect()}
    assert got == want


def _direct(odd_dir):
    pc, ud, im = _read(odd_dir, "phone_contacts"), _read(odd_dir, "user_details"), _read(odd_dir, "identity_map")
    owners = {}
    persons_of = im.groupby("user_id").risk_user_id.apply(set).to_dict()
    for u, ph in zip(ud.id_user, ud.regphone):
        if _phone(ph) and u in persons_of:
            owners.setdefault(_phone(ph), set()).update(persons_of[u])
    d = {}
    for p, ph in zip(pc.risk_user_id, pc.contact_phone):
        for q in owners.get(_phone(ph), ()):
            if q != p:
                d.setdefault(p, set()).add(q)
    return pc, d


def test_contact_network_counts(spark, odd_dir):
    pc, d = _direct(odd_dir)
    src = load_sources(spark, odd_dir)
    bad = {r.person for r in NW.bad_persons(src).collect()}
    want = {}
    for p in set(pc.risk_user_id.dropna()):
        d1 = d.get(p, set())
        d2 = set().union(*[d.get(q, set()) for q in d1]) - d1 - {p} if d1 else set()
        want[p] = (len(d1), len(d1 & bad), len(d2), len(d2 & bad))
    got = {r.risk_user_id: (r.n_order1, r.n_order1_bad, r.n_order2, r.n_order2_bad)
           for r in jobs.contact_network_counts(spark, odd_dir).collect()}
    assert got == want


def test_contact_graph_rank(spark, odd_dir):
    pc, d = _direct(odd_dir)
    im = _read(odd_dir, "identity_map")
    nodes = sorted(set(im.risk_user_id.dropna()) | set(pc.risk_user_id.dropna()))
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.zeros(n)
        dangling = 0.0
        for i, node in enumerate(nodes):
            outs = d.get(node)
            if outs:
                for q in outs:
                    nxt[idx[q]] += r[i] / len(outs)
            else:
                dangling += r[i]
        nxt = 0.15 / n + 0.85 * (nxt + dangling / n)
        if np.abs(nxt - r).sum() < 1e-13:
            r = nxt
            break
        r = nxt
    got = {row.risk_user_id: row.rank for row in jobs.contact_graph_rank(spark, odd_dir).collect()}
    assert set(got) == set(nodes)
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) <= 1e-3 * r[idx[node]]


def test_components_of_a_long_chain(spark):
    order = list(range(1000))
    random.Random(5).shuffle(order)
    chain = [(node, f"k{i + side}") for i, node in enumerate(order) for side in (0, 1)]
    memberships = spark.createDataFrame(chain + [(2000, "alone"), (2001, None)], "node long, key string")
    got = connected_components(memberships.select("node"), memberships).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(1000)] + [(2000, 2000), (2001, 2001)]


def test_ranks_of_small_graphs(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node long")
    edges = spark.createDataFrame([(1, 2), (1, 2), (3, 2)], "src long, dst long")
    ranks = dict(map(tuple, pagerank(nodes, edges).collect()))
    assert abs(sum(ranks.values()) - 1) < 1e-6 and abs(ranks[1] - ranks[3]) < 1e-9
    assert abs(ranks[2] / ranks[1] - 2.7) < 1e-4  # two sources pass on 0.85 of their ranks each
    assert pagerank(nodes.limit(0), edges.limit(0)).count() == 0
