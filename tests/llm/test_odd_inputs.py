"""Operators against plain versions on random small tables, and on empty, repeated and clashing rows.  All texts are made up."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.exact_dedup import DigestIndex
from ledgerlens.llm.jobs import tokenizer_json
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality_classifier import score_quality
from ledgerlens.llm.quality_rules import grow, judge_quality
from ledgerlens.llm.token_files import read_token_files, write_token_files
from ledgerlens.llm.url_filter import filter_captures
from ledgerlens.session import scratch_path

WORD = re.compile("[^\x20\x09-\x0d]+")
needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def _texts():
    chosen = random.Random(4)
    parts = ["a", "b b", "c", "é中", "#", "*$", "\n", "\n\n", " ", "\t", "|x|", " ", "\x0b", "\U0001f600"]
    texts = [" ".join(chosen.choice(parts) for _ in range(chosen.randrange(40))) for _ in range(200)]
    return [None, "", " \n ", "same " * 50_000, *texts, texts[5]]


def _counts(text):
    words, seen, dup_lines = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        dup_lines += bool(WORD.search(line)) and line in seen
        seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            repeated.update(range(i, i + 5))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup_lines, len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_text_counts_equal_a_plain_count(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    labels = spark.createDataFrame([], "doc_id long, label int")
    judged = judge_quality(docs, labels).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r[0]: tuple(r[1:]) for r in judged.collect()} == {i: _counts(t) for i, t in enumerate(texts)}


def test_trees_are_monotonic_where_they_have_to_be():
    chosen = np.random.default_rng(5)
    rows = chosen.random((3000, 3))
    # The labels rise and fall with the first two features, so trees without directions would follow both ways.
    labels = (np.sin(9 * rows[:, 0]) - np.cos(7 * rows[:, 1]) + rows[:, 2] > 0.5).astype(float)
    trees = grow(rows, labels, [1, -1, 0])
    for feature, direction in ((0, 1), (1, -1)):
        for row in rows[:50]:
            line = np.tile(row, (60, 1))
            line[:, feature] = np.linspace(-0.5, 1.5, 60)
            assert (np.diff(trees.scores(line)) * direction >= -1e-12).all()
    assert np.ptp(trees.scores(rows)) > 0.1


def test_quality_of_empty_and_repeated_rows(spark):
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id long, label int")
    docs = spark.createDataFrame([(1, "x y"), (1, "x y"), (2, None), (None, "z")], "doc_id long, text string")
    for judge in (score_quality, judge_quality):
        assert judge(docs.limit(0), labels).count() == 0
        found = judge(docs, labels).collect()
        assert sorted(str(r.doc_id) for r in found) == ["1", "1", "2", "None"]
        assert len({r.score for r in found if r.doc_id == 1}) == 1


def test_exact_groups_equal_a_plain_grouping(spark):
    texts = _texts() + ["ABC", "abc", "É", "é", None]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(7, texts[7], "x")]
    fold = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups, last = Counter(fold(t) for _, t, _ in rows), {fold(t): i for i, t in sorted((i, t or "") for i, t, _ in rows)}
    folder = scratch_path(spark, "digests-test")
    index = DigestIndex(spark, folder, "digests_" + folder.rpartition("-")[2], buckets=4)
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    assert index.add(docs.limit(0)).count() == 0
    found = sorted(tuple(r) for r in index.add(docs).collect())
    assert found == sorted((i, last[fold(t)], groups[fold(t)], i == last[fold(t)], hashlib.sha256(fold(t).encode()).hexdigest())
                           for i, t, _ in rows)


def test_captures_equal_a_plain_lookup(spark):
    chosen, start = random.Random(6), dt.datetime(2024, 1, 1)
    hosts, paths = ["a.example", "b.a.example", "c.example", "xa.example"], ["", "/", "/p", "/p/", "/p/q?r=1", "/pq"]
    entries = ["a.example", "c.example/", "c.example/p/", "b.a.example/p"]
    changes = [(chosen.choice(entries), start + dt.timedelta(days=chosen.randrange(20)), chosen.random() < 0.6) for _ in range(30)]
    pages = [(i % 150, f"http://{chosen.choice(hosts)}{chosen.choice(paths)}", start + dt.timedelta(days=chosen.randrange(22)), "x")
             for i in range(200)]

    def covers(entry, url):
        host, _, path = url.removeprefix("http://").partition("/")
        at, slash, below = entry.partition("/")
        if not slash:
            return host == at or host.endswith("." + at)
        path = path.partition("?")[0]
        return host == at and (path == below or not below or (below.endswith("/") and path.startswith(below)))

    def listed(entry, when):
        known = [(at, on) for name, at, on in changes if name == entry and at <= when]
        return bool(known) and max(known)[1]

    captures = spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, entry string")
    dated = spark.createDataFrame(changes, "entry string, changed_at timestamp, listed boolean")
    found = Counter((r.page_id, r.url, r.fetched_at, r.blocked) for r in filter_captures(captures, dated).collect())
    assert found == Counter((i, url, at, any(covers(e, url) and listed(e, at) for e in entries)) for i, url, at, _ in pages)
    assert filter_captures(captures.limit(0), dated).count() == 0
    assert filter_captures(captures, dated.limit(0)).where("blocked").count() == 0


@needs_tokenizer
def test_tokens_of_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (2, None)], "doc_id long, text string")
    folder = scratch_path(spark, "tokens-test")
    write_token_files(docs, folder, tokenizer_json(), end_id=0)
    found = read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in found] == [1, 1, 2] and found[0].ids == found[1].ids and found[2].n_tokens == 1
    assert pack_documents(docs.limit(0), tokenizer_json(), end_id=1, length=64).count() == 0
    packed = pack_documents(docs, tokenizer_json(), end_id=1, length=64)
    assert packed.agg(F.sum("length")).first()[0] == sum(r.n_tokens for r in found)
