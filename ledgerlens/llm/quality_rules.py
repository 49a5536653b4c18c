"""Quality rules: fixed limits on repetition and length, then boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.linking import stored
from ledgerlens.llm.textstats import statistics

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each feature with the way the score may move as it grows: -1 down only, 0 either way.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1, "stutters": -1, "upper": -1,
            "exclaims": -1, "pipes": -1, "duplicates": 0}
MOST_EXAMPLES = 50_000  # labelled documents that the trees are grown on, picked by a hash of doc_id
TREES, DEPTH, RATE, BINS, LEAF_WEIGHT = 40, 3, 0.3, 32, 5.0
KEEP_FROM = 0.3


def _features(n: dict[str, np.ndarray]) -> np.ndarray:
    n = {name: values.astype(float) for name, values in n.items()}
    share = lambda part, whole: n[part] / (n[whole] + 20)
    return np.column_stack([
        np.log1p(n["n_words"]), (n["word_chars"] + 50) / (n["n_words"] + 10), share("n_symbols", "word_chars"),
        share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"), share("n_stutters", "n_words"),
        share("n_upper", "word_chars"), share("n_exclaims", "n_words"), share("n_pipe_words", "n_words"),
        (n["n_words"] - n["n_distinct_words"]) / (n["n_words"] + 20)])


@dataclass
class Trees:
    """Complete binary trees, flat: node i of a tree has the children 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    limit: np.ndarray  # rows with a value up to the limit go left
    leaf: np.ndarray  # trees x leaves

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow(rows: np.ndarray, labels: np.ndarray, directions: list[int]) -> Trees:
    """Boost trees on the logistic loss, with splits that respect each feature's direction.

    A split on a feature with a direction needs child values in that order, and bounds what the
    leaves below may hold by the middle of the two, so whole trees are monotonic in the feature.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T, strict=True)])
    rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(rate / (1 - rate)))
    total, inner = np.full(len(rows), base), 2 ** DEPTH - 1
    feature, limit = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    leaf = np.zeros((TREES, inner + 1))
    value = lambda g, h, low, high: np.clip(g / (h + 1), low, high)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node, bounds = np.zeros(len(rows), np.int64), {0: (-4.0, 4.0)}
        for i in range(inner):
            own = np.flatnonzero(node == i)
            low, high = bounds[i]
            best, split = 1e-6, None
            for f, direction in enumerate(directions):
                if not len(own) or not len(edges[f]):
                    continue
                sums = [np.bincount(binned[own, f], w[own], len(edges[f]) + 1) for w in (slope, weight)]
                (gl, hl), (g, h) = (np.cumsum(s)[:-1] for s in sums), (s.sum() for s in sums)
                left, right = value(gl, hl, low, high), value(g - gl, h - hl, low, high)
                whole = value(g, h, low, high)
                gain = sum(2 * a * v - (b + 1) * v * v for a, b, v in ((gl, hl, left), (g - gl, h - hl, right)))
                gain = gain - (2 * g * whole - (h + 1) * whole * whole)
                gain[(np.minimum(hl, h - hl) < LEAF_WEIGHT * 0.01) | (direction * (right - left) < 0)] = 0
                k = int(np.argmax(gain))
                if gain[k] > best:
                    best, split = gain[k], (f, k, (left[k] + right[k]) / 2)
            bounds[2 * i + 1] = bounds[2 * i + 2] = (low, high)
            if split:
                f, k, middle = split
                feature[tree, i], limit[tree, i] = f, edges[f][k]
                if directions[f]:
                    sides = ((middle, high), (low, middle))
                    bounds[2 * i + 1], bounds[2 * i + 2] = sides if directions[f] < 0 else sides[::-1]
            node[own] = 2 * i + 1 + (rows[own, feature[tree, i]] > limit[tree, i])
        for i in range(inner + 1):
            own = node == inner + i
            leaf[tree, i] = RATE * value(slope[own].sum(), weight[own].sum(), *bounds[inner + i])
        total += leaf[tree, node - inner]
    return Trees(base, feature, limit, leaf)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = statistics(batch.column(1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(n[name]) for name in COUNTS), pa.array(list(_features(n)), pa.list_(pa.float64()))],
            ["doc_id", *COUNTS, "features"])


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    A document fails the fixed rules with fewer than ten words, or when over a fifth of its words
    stand in five-word windows that it holds more than once.  The others are kept if the trees,
    grown on ``labels`` (``doc_id``, ``label``: 1 good, 0 bad), score them ``KEEP_FROM`` or more; without
    labels of both kinds all are kept.  Returns per row of ``docs``: ``doc_id``, the counts in
    ``COUNTS``, ``base_failed``, ``kept`` and ``score``.  A null text counts as empty.
    """
    counted = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _count, "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS) + ", features array<double>"), "text-counts")
    examples = (counted.join(labels.where("label IN (0, 1)").select("doc_id", "label"), "doc_id")
                .orderBy(F.xxhash64("doc_id"), "label").limit(MOST_EXAMPLES).select("features", "label").toPandas())
    trees = None
    if examples["label"].nunique() == 2:
        trees = grow(np.array(examples["features"].tolist()), examples["label"].to_numpy(float), list(FEATURES.values()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("features").flatten()).reshape(-1, len(FEATURES))
            values = trees.scores(rows) if trees else np.ones(len(rows))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("doc_id", *COUNTS)), pa.array(values)],
                                             ["doc_id", *COUNTS, "score"])

    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return (counted.mapInArrow(score, "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS) + ", score double")
            .select("doc_id", *COUNTS, failed.alias("base_failed"),
                    (~failed & (F.col("score") >= KEEP_FROM)).alias("kept"), "score"))
