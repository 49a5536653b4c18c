"""Near-duplicate documents: MinHash candidates, confirmed on the full sets of word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.linking import group_by_buckets, shared_buckets, stored, stored_briefly
from ledgerlens.llm.textstats import Slice, slices, windows, words

# Two documents that share 75 % of their shingles miss every band once in 200,000 times, and agree in
# fewer than LEAST_EQUAL minima once in ten million times.
BANDS, ROWS = 32, 4
LEAST_EQUAL = 70
CELL_SHINGLES = 1 << 20  # a task compares about twice as many at a time
BROADCAST_BYTES = 16 << 20  # ids up to this size are sent to all tasks, so that texts need no shuffle
_RANDOM = np.random.default_rng(4)
_FACTORS = _RANDOM.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def _shingles(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return windows(words(part, fold_case=True))


def _minima(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the runs of ``hashes`` that start at ``first``."""
    minima = np.zeros((len(first), BANDS * ROWS), np.uint64)
    if len(first):
        for k, (factor, term) in enumerate(zip(_FACTORS, _TERMS, strict=True)):
            minima[:, k] = np.minimum.reduceat(hashes * factor + term, first)
    return minima


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document with words: the size and digest of its shingle set, and a bucket per band of minima."""
    for batch in batches:
        for part in slices(batch.column(1)):
            hashes, first, last = _shingles(part)
            full = np.flatnonzero(last > first)
            minima = _minima(hashes, first[full])
            bands = np.full((len(full), BANDS), 7, np.uint64) * np.arange(1, BANDS + 1, dtype=np.uint64)
            for k in range(ROWS):
                bands = (bands ^ minima[:, k::ROWS]) * _FACTORS[k]
                bands ^= bands >> np.uint64(31)
            sets = [np.unique(hashes[first[i]:last[i]]) for i in full]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, len(first)).take(pa.array(full)),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document with words: its shingle set and its signature, the upper half of every minimum."""
    for batch in batches:
        for part in slices(batch.column(1)):
            hashes, first, last = _shingles(part)
            full = np.flatnonzero(last > first)
            signatures = (_minima(hashes, first[full]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            sets = [np.unique(hashes[first[i]:last[i]]).view(np.int64) for i in full]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, len(first)).take(pa.array(full)),
                 pa.array(sets, pa.list_(pa.int64())), pa.array(list(signatures), pa.list_(pa.int32()))],
                ["id", "shingles", "signature"])


def _light(frame: DataFrame, size: Column) -> DataFrame:
    """``frame``, stored, to be broadcast if its rows, of ``size`` bytes each, are small in sum."""
    total = frame.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(frame) if total <= BROADCAST_BYTES else frame


def _joining_links(cell: pa.Table, percent: int) -> pa.Table:
    """Links that join the groups (``own``) of a cell's documents.

    Each document that asks is compared with all others at once: by signature, then, if any is alike,
    on the full sets.  A link is returned only if it joins two groups, so there are fewer links than groups.
    """
    ids, group = cell["id"].to_numpy(), cell["own"].to_numpy().copy()
    signatures = cell["signature"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    sets = cell["shingles"].combine_chunks()
    size = sets.value_lengths().to_numpy().astype(np.int64)
    first = np.cumsum(size) - size
    names, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    marked = np.zeros(len(names), bool)
    links = []
    for x in np.flatnonzero(cell["asks"].to_numpy()):
        likely = (group != group[x]) & ((signatures == signatures[x]).sum(axis=1) >= LEAST_EQUAL)
        if not likely.any():
            continue
        own = codes[first[x]:first[x] + size[x]]
        marked[own] = True
        both = np.add.reduceat(marked[codes], first, dtype=np.int64)
        marked[own] = False
        for y in np.flatnonzero(likely & (100 * both >= percent * (size + size[x] - both))):
            if group[y] != group[x]:
                links.append((ids[x], ids[y]))
                group[group == group[x]] = group[y]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``; other columns are ignored) by shared word shingles.

    A document's set holds its distinct windows of five words, with A-Z lower-cased; a shorter text
    is one shingle.  Two documents are linked when their sets' intersection is at least ``percent``
    of their union.  Returns one row per ``doc_id``: ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept`` (it is that one).  Texts that are null or hold no
    word have size 0 and are linked with nothing.  Rows repeated under one ``doc_id`` count as one
    document; rows without a ``doc_id`` are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    signed = stored(texts.mapInArrow(
        _sign, "doc_id long, n_shingles long, digest binary, bands array<long>"), "signatures")
    # Documents with equal sets count as one from here on.
    classes = stored(signed.groupBy("digest").agg(F.min("doc_id").alias("id")), "classes")
    heads = stored(signed.join(classes, "digest").where("doc_id = id").dropDuplicates(["digest"])
                   .select("id", "n_shingles", "bands"), "heads")

    def search(members: DataFrame) -> DataFrame:
        asked = stored(members.select(F.col("id").alias("doc_id")).distinct(), "asked")
        sets = stored(texts.join(_light(asked, F.lit(16)), "doc_id", "left_semi").mapInArrow(
            _sets, "id long, shingles array<long>, signature array<int>"), "sets")
        # A large bucket is dealt into parts, and so are its documents that ask: a cell is one part of each.
        parts = lambda size: F.greatest(F.ceil(F.sum(size) / CELL_SHINGLES), F.lit(1).cast("long"))
        sizes = members.join(heads.select("id", "n_shingles"), "id").groupBy("bucket").agg(
            parts(F.col("n_shingles")).alias("parts"),
            parts(F.when(F.col("asks"), F.col("n_shingles")).otherwise(0)).alias("asking"))
        part = lambda of: F.pmod(F.xxhash64("id"), of)
        each = lambda of, cell: F.transform(F.sequence(F.lit(0).cast("long"), F.col(of) - 1), cell)
        asked_in = each("asking", lambda i: F.struct(i.alias("i"), part("parts").alias("j")))
        asks_in = each("parts", lambda j: F.struct(part("asking").alias("i"), j.alias("j")))
        cells = members.join(sizes, "bucket").select("bucket", "id", "own", "asks", F.explode(
            F.when(F.col("asks"), F.array_union(asked_in, asks_in)).otherwise(asked_in)).alias("cell"))
        return (cells.join(sets, "id").groupBy("bucket", "cell")
                .applyInArrow(lambda cell: _joining_links(cell, percent), "a long, b long"))

    with stored_briefly(heads.select("id", F.explode("bands").alias("bucket")), "bands") as entries:
        shared = shared_buckets(entries)
    groups = group_by_buckets(shared, search=search)
    labels = (classes.join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("digest", F.coalesce("component", "id").alias("component_id")))
    found = (signed.select("doc_id", "n_shingles", "digest").join(labels, "digest")
             .select("doc_id", "n_shingles", "component_id"))
    empty = texts.select("doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return (found.union(empty).groupBy("doc_id")
            .agg(F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
