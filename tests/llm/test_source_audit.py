"""Source divergences against plain loops over all sources and terms.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import source_audit
from ledgerlens.llm.source_audit import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, term string"  # the last clashes with a working column


def _expected(rows, least_docs=3, top_terms=200):
    found, docs_with, groups = Counter(), Counter(), set()
    for _, text, lang, source, _ in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = re.findall(source_audit.TERMS, re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups.add((lang, source))
        found.update((lang, source, t) for t in terms)
        docs_with.update((lang, t) for t in set(terms))
    out = []
    for lang, source in groups:
        kept = [t for x, t in docs_with if x == lang and docs_with[x, t] >= least_docs]
        names = [s for x, s in groups if x == lang]
        total = {s: sum(found[lang, s, t] for t in kept) for s in names}
        share = lambda n, of: 1 + 10**9 * (n + 1) // (of + len(kept))
        p = {t: share(found[lang, source, t], total[source]) for t in kept}
        excess = lambda p, q: (p - q) * (p - q) // q
        pairs = [(s, sum(excess(p[t], share(found[lang, s, t], total[s])) for t in kept)) for s in names if s != source]
        q = {t: share(sum(found[lang, s, t] for s in names), sum(total.values())) for t in kept}
        terms = [(t, excess(p[t], q[t])) for t in kept if found[lang, source, t] and p[t] > q[t]]
        for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top_terms)):
            items.sort(key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, item, value, i) for i, (item, value) in enumerate(items[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize(("sources", "terms"), [(32, 4096), (2, 5)])  # one cell a language, and many
def test_equals_plain_loops(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(source_audit, "SOURCES_PER_BLOCK", sources)
    monkeypatch.setattr(source_audit, "TERMS_PER_BLOCK", terms)
    chosen = random.Random(1)
    words = ["Ab", "bc", "Öl", "öl", "don't", "x1y", "中文", "zz", "qu", "re", "st", "ÉÉ", "Ed", "fg", "hi"]
    rows = [(i, " ".join(chosen.choices(words, range(1, 16), k=chosen.randrange(30))), chosen.choice(["en", "fr", None]),
             chosen.choice(["a", "b", "c", "d", "é", "", None]), "x") for i in range(120)]
    rows += [(1, "rare", "de", "only", "x"), (2, "none", "it", "a", "x"), (3, None, "it", "b", "x"), (4, "ab " * 50_000, "en", "a", "x"),
             (5, "", "en", "silent", "x"), rows[0]]
    found = audit_sources(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect())) == _expected(rows)


def test_only_the_first_terms_are_listed(spark):
    rows = [(i, " ".join(f"{chr(97 + k)}x" for k in range(i % 7, 20)), "en", "ab"[i % 2], "x") for i in range(30)]
    found = audit_sources(spark.createDataFrame(rows, SCHEMA), top_terms=3)
    assert sorted(map(tuple, found.collect())) == _expected(rows, top_terms=3)


def test_counts_are_exact_beyond_64_bits(spark):
    n, total, n_terms = 12_345_678_901_234, 98_765_432_109_876, 1234
    frame = spark.createDataFrame([(n, total, n_terms)], "n long, total long, n_terms long")
    assert frame.select(source_audit._share("n", "total")).first()[0] == 1 + 10**9 * (n + 1) // (total + n_terms)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
