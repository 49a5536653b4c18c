"""The dossier cell table, its section sizes, documents and the resumable book run."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.profile_json import FIELD_LABELS
from ledgerlens.plans import dossier as D
from ledgerlens.plans import sections as S
from ledgerlens.sources.tables import load_sources
from tests.helpers import assert_same, spark_rows


def _text(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return str(v)


def _expected_cells(spark, src, known):
    """Cells rebuilt in plain Python from the collected section rows."""
    frames = D.section_frames(src, spark.createDataFrame([(t,) for t in known], "trade_no string"),
                              S.subjects(src, known))
    out = []
    for section in D.LAYOUT:
        df = frames[section.query]
        rows = [r.asDict() for r in df.collect()]
        row_key = "id" if section.query == "address_book_entries" else "row_no"
        cols = [c for c in df.columns if c not in ("request_trade_no", "row_no")]
        labels = [FIELD_LABELS.get(c, c) if section.query == "risk_profile" else c for c in cols]
        if section.form == "grid":
            for t in known:
                out += [(t, section.number, 0, i, lab, lab) for i, lab in enumerate(labels, 1)]
        for r in rows:
            if section.form == "bullets" and r[row_key] != 1:
                continue
            out += [(r["request_trade_no"], section.number, r[row_key], i, lab, _text(r[c]))
                    for i, (c, lab) in enumerate(zip(cols, labels), 1)]
    return out


def _known(src, n=6):
    o = src.rental_orders.select("trade_no").distinct().orderBy("trade_no")
    return [r[0] for r in o.limit(n).collect()]


def test_cells_equal_brute_force(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    known = _known(src)
    got = spark_rows(D.build_cells(src, known + ["99999999999999999999"]))
    want = sorted(((t, float(s), float(r), float(c), lab, val) for t, s, r, c, lab, val in
                   _expected_cells(spark, src, known)),
                  key=lambda row: tuple((x is None, str(type(x)), x if x is not None else 0) for x in row))
    assert_same(got, want, "cells")


def test_batch_equals_single(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    known = _known(src, 8)
    batch = D.build_cells(src)
    for t in known[:3]:
        single = D.build_cells(src, [f"  {t} "])
        assert_same(spark_rows(single), spark_rows(batch.where(F.col("request_trade_no") == t)), t)


def test_section_sizes_cover_all_sections(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    known_df = src.rental_orders.select("trade_no").distinct()
    cells = D.build_cells(src)
    sizes = D.section_sizes(src)
    rows = sizes.collect()
    n_known = known_df.count()
    assert len(rows) == 14 * n_known
    by_key = {(r.request_trade_no, r.section_no): (r.n_rows, r.n_cols) for r in rows}
    expect = {}
    for c in cells.collect():
        k = (c.request_trade_no, c.section_no)
        nr, nc = expect.get(k, (0, 0))
        expect[k] = (max(nr, c.row_no), max(nc, c.col_no))
    for k, v in by_key.items():
        assert v == expect.get(k, (0, 0)), k


def test_label_cells_relabel_and_keep_values(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    known = _known(src, 3)
    # Made-up English labels for the test.
    relabelled = D.label_cells(src, known, labels={14: {"ip": "IP address"}}, headings={14: "Logins"}).collect()
    plain = {(c.request_trade_no, c.section_no, c.row_no, c.col_no): c for c in D.build_cells(src, known).collect()}
    assert len(relabelled) == len(plain)
    for c in relabelled:
        base = plain[(c.request_trade_no, c.section_no, c.row_no, c.col_no)]
        if c.section_no == 14:
            assert c.heading == "Logins"
            if c.column_name == "ip":
                assert c.label == "IP address"
                assert c.value == ("IP address" if c.row_no == 0 else base.value)
                continue
        else:
            assert c.heading == D.HEADINGS[c.section_no]
        assert (c.label, c.value) == (base.label, base.value)


@pytest.mark.parametrize("part_rows", [1000, 2])
def test_assembled_dossier_round_trips_cells(spark, odd_dir, monkeypatch, part_rows):
    monkeypatch.setattr(D, "PART_ROWS", part_rows)
    src = load_sources(spark, odd_dir)
    known = _known(src, 3)
    cells = D.build_cells(src, known).persist()
    parts = {(r.request_trade_no, r.part_no): r for r in D.dossier_json(cells).collect()}
    assert {t for t, _ in parts} == set(known)
    found = []
    for (t, part_no), r in parts.items():
        doc = json.loads(r.content)
        assert doc["title"] == D.TITLE
        numbers = [s["section_no"] for s in doc["sections"]]
        assert numbers == list(range(1, 15)) if part_no == 1 else numbers == sorted(set(numbers))
        assert all(s["heading"] == D.HEADINGS[s["section_no"]] for s in doc["sections"])
        assert all(len({c["row_no"] for c in s["cells"]} - {0}) <= part_rows for s in doc["sections"])
        assert r.n_cells == sum(len(s["cells"]) for s in doc["sections"])
        found += [(t, s["section_no"], c["row_no"], c["col_no"], c["label"], c["value"]) for s in doc["sections"] for c in s["cells"]]
    assert sorted(found, key=str) == sorted(map(tuple, cells.collect()), key=str)
    assert len(parts) == len(known) if part_rows == 1000 else len(parts) > len(known)


def test_rows_and_cells_assemble_to_the_same_dossiers(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    known = _known(src, 3)
    rows, names = D.build_rows(src, known)
    whole = D.dossier_json(rows, names)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, D.dossier_json(D.build_cells(src, known)).collect()))
    stored = spark.createDataFrame([("a", 3, 1, ["x"])], "request_trade_no string, section_no int, row_no int, values array<string>")
    plan = D.dossier_json(stored, names)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("part_rows", [1000, 2])
def test_sections_of_a_party_are_built_once_for_all_its_orders(spark, odd_dir, monkeypatch, part_rows):
    monkeypatch.setattr(D, "PART_ROWS", part_rows)
    src = load_sources(spark, odd_dir)
    busy = src.rental_orders.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").select("user_id").limit(2)
    known = [r.trade_no for r in src.rental_orders.where("trade_no IS NOT NULL").join(busy, "user_id", "left_semi")
             .select("trade_no").distinct().orderBy("trade_no").limit(8).collect()]
    seen = []
    frames = D.section_frames
    monkeypatch.setattr(D, "section_frames", lambda *args: seen.append(frames(*args)) or seen[-1])
    dossiers = D.build_dossiers(src, known)
    assert seen[0]["login_history"].select(D.REQ).distinct().count() < len(known)
    assert sorted(map(tuple, dossiers.collect())) == sorted(map(tuple, D.dossier_json(*D.build_rows(src, known)).collect()))


def test_every_party_section_is_built_by_one_query_with_a_grid():
    assert [n for numbers in D.PARTY_QUERIES for n in numbers] == [s.number for s in D.PARTY_SECTIONS]
    grids = {s.number for s in D.LAYOUT if s.form == "grid"}
    assert all(grids & set(numbers) for numbers in D.PARTY_QUERIES)


def test_parties_share_account_and_person(spark, monkeypatch):
    subj = spark.createDataFrame([("a", 1, 5), ("b", 1, 5), ("c", 1, None), ("d", 1, 5), ("d", 1, 6), ("e", None, 5), ("f", None, 5)],
                                 "request_trade_no string, user_id long, risk_user_id long")
    found = {}
    for r in D.parties(subj).collect():
        found.setdefault(r.party, set()).add(r.request_trade_no)
    assert sorted(map(sorted, found.values())) == [["a", "b"], ["c"], ["d"], ["e", "f"]]
    monkeypatch.setattr(D, "PARTY_REQUESTS", 10)
    many = spark.range(100).selectExpr("concat('o', id) AS request_trade_no", "1L AS user_id", "2L AS risk_user_id")
    assert 1 < D.parties(many).select("party").distinct().count() <= 11
