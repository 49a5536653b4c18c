"""Exact, near and line deduplication against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time
import uuid
from pathlib import Path

import pyarrow as pa
import pytest

from ledgerlens.llm import linking, near_dedup
from ledgerlens.llm.exact_dedup import DigestIndex
from ledgerlens.llm.linking import components
from ledgerlens.llm.near_dedup import near_duplicates
from ledgerlens.session import scratch_path

SCHEMA = "doc_id long, text string, kept string"  # the last clashes with a result column


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts], SCHEMA)


def _prose(seed: int, n: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choice("abcdefghij") for _ in range(6)) for _ in range(n)]


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(nodes, linked):
    label = {i: i for i in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(1000, 1000 + i) for i in range(1, 400)] + [(7, 7), (5, None)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(1000, 1400), 1000)}


def test_near_duplicates_equal_brute_force(spark):
    chosen, texts = random.Random(5), [(1, None), (2, ""), (3, " \n\t"), (4, "two words"), (5, "TWO\twords"), (6, "é É")]
    for group in range(12):
        base = _prose(group, 60)
        for copy in range(8):
            words = list(base)
            for _ in range(copy % 4):
                words[chosen.randrange(60)] = "changed"
            texts.append((len(texts) + 10, " ".join(words)))
    texts += [(500, " ".join(_prose(1, 40_000))), (501, " ".join(_prose(1, 40_000)[:39_000]))]
    sets = {i: _shingles(t) for i, t in texts}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = _groups(sets, linked)
    found = near_duplicates(_frame(spark, texts + texts[:3])).collect()
    assert sorted(tuple(r) for r in found) == sorted((i, len(s), label[i], label[i] == i) for i, s in sets.items())


def test_large_buckets_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CELL_SHINGLES", 500)
    chosen, base, texts = random.Random(6), _prose(50, 80), []
    for i in range(120):  # most pairs are just below the limit, some above it
        words = list(base)
        for at in chosen.sample(range(80), 2):
            words[at] = f"changed{i % 40}"
        texts.append((i, " ".join(words)))
    sets = {i: _shingles(t) for i, t in texts}
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert {r.doc_id: r.component_id for r in near_duplicates(_frame(spark, texts)).collect()} == _groups(sets, linked)


def test_links_found_in_a_cell_join_all_its_groups():
    sets = [[1, 2, 3, 4], [1, 2, 3, 4, 5], [1, 2, 3, 5], [7, 8], [7, 8], [9]]
    cell = pa.table({"id": [10, 11, 12, 13, 14, 15], "own": [10, 10, 12, 13, 14, 15], "shingles": sets,
                     "signature": [[0] * 128] * 6, "asks": [False, False, True, True, True, True]})
    found = near_dedup._joining_links(cell, 75)
    assert {frozenset(link.values()) for link in found.to_pylist()} == {frozenset((11, 12)), frozenset((13, 14))}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(_frame(spark, [])).count() == 0


def test_digest_index_keeps_the_last_copy_and_remembers(spark):
    first = [(1, "Same"), (2, "sAME"), (3, None), (4, ""), (5, "É"), (6, "é"), (7, "x" * 100_000)]
    path = scratch_path(spark, "index-test")
    index = DigestIndex(spark, path, f"digests_{uuid.uuid4().hex}", buckets=4)
    found = {r.doc_id: r for r in index.add(_frame(spark, first)).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in found.items()} == {
        1: (2, 2, False), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True), 6: (6, 1, True), 7: (7, 1, True)}
    assert found[1].text_sha256 == hashlib.sha256(b"same").hexdigest()
    assert found[5].text_sha256 == hashlib.sha256("É".encode()).hexdigest()
    again = DigestIndex(spark, path, f"digests_{uuid.uuid4().hex}", buckets=4)
    later = {r.doc_id: (r.keep_id, r.kept) for r in again.add(_frame(spark, [(10, "SAME"), (11, "new")])).collect()}
    assert later == {10: (2, False), 11: (11, True)}
    assert index.add(_frame(spark, [])).count() == 0
    # A job that failed after adding a batch adds it again, and keeps the same documents.
    repeated = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in index.add(_frame(spark, first)).collect()}
    assert repeated == {i: (r.keep_id, r.group_size, r.kept) for i, r in found.items()}


@pytest.fixture(scope="module")
def lines():
    a, b = " ".join(_prose(1, 60)), " ".join(_prose(2, 60))
    return [(1, f"{a}\nshort line\n{b}"), (2, f"{a.upper()}!\nshort line\nonly here are these words"), (3, f"{b}."),
            (4, None), (5, ""), (6, f"{a}\n{a}")]


def _edited(line: str, edits: int, chosen: random.Random) -> str:
    letters = list(line)
    for _ in range(edits):
        at, kind = chosen.randrange(len(letters)), chosen.randrange(3)
        letters[at:at + (kind != 0)] = [] if kind == 1 else [chosen.choice("klmnopqrst")]
    return "".join(letters)


def test_buckets_are_matched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(linking, "PASS_ENTRIES", 10)
    entries = spark.createDataFrame([(i % 40 - 20, i) for i in range(60)] + [(99, 1), (None, 1), (None, 2)], "bucket long, id long")
    found = sorted((r.bucket, r.id, r.n) for r in linking.shared_buckets(entries).collect())
    assert found == sorted((i % 40 - 20, i, 2) for i in range(60) if i < 20 or i >= 40)


def test_shuffle_files_go_when_a_table_is_stored(spark):
    folders = [Path(str(folder)) for folder in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    files = lambda: {path.name for folder in folders for path in folder.rglob("shuffle_*")}
    before = files()
    linking.stored(spark.range(1000).groupBy("id").count(), "counts")
    ends = time.monotonic() + 20
    while files() - before and time.monotonic() < ends:  # they are removed in the background
        time.sleep(0.2)
    assert not files() - before
