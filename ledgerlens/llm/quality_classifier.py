"""Document quality by a regularised quadratic discriminant over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.linking import stored
from ledgerlens.llm.textstats import statistics

SHRINKAGE = 0.02  # how far each class covariance moves towards its own diagonal
RIDGE = 1e-4  # added to every variance
FEATURES = ("word_length", "symbols", "upper", "exclaims", "pipes", "repeats", "stutters", "duplicates", "dup_lines",
            "sentences")


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text: the log of the mean word length, and square roots of shares.

    Twenty units are added below each share, so that a few words give no extreme one.
    """
    n = {name: values.astype(float) for name, values in statistics(texts).items()}
    share = lambda part, whole: np.sqrt(n[part] / (n[whole] + 20))
    return np.column_stack([
        np.log((n["word_chars"] + 50) / (n["n_words"] + 10)), share("n_symbols", "word_chars"),
        share("n_upper", "word_chars"), share("n_exclaims", "n_words"), share("n_pipe_words", "n_words"),
        share("n_repeat_words", "n_words"), share("n_stutters", "n_words"),
        np.sqrt((n["n_words"] - n["n_distinct_words"]) / (n["n_words"] + 20)), share("n_dup_lines", "n_lines"),
        share("n_sentence_ends", "n_words")])


@dataclass
class QuadraticDiscriminant:
    """Gaussian class densities; ``factors`` holds the inverse Cholesky factor of each covariance."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_moments(cls, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> QuadraticDiscriminant:
        """Fit classes 0 and 1 from their row counts, sums and sums of outer products."""
        means = sums / counts[:, None]
        covariances = squares / counts[:, None, None] - np.einsum("ci,cj->cij", means, means)
        eye = np.eye(means.shape[1])
        factors = np.linalg.inv(np.linalg.cholesky((1 - SHRINKAGE) * covariances + SHRINKAGE * covariances * eye + RIDGE * eye))
        logs = np.log(np.einsum("cii->ci", factors)).sum(axis=1) + np.log(counts / counts.sum())
        return cls(means, factors, logs)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1, from the difference of the log-densities."""
        density = [offset - 0.5 * np.square((rows - mean) @ factor.T).sum(axis=1)
                   for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(column) for column in features(batch.column(1)).T)], ["doc_id", *FEATURES])


def fit(described: DataFrame, labels: DataFrame) -> QuadraticDiscriminant | None:
    """Fit on all labelled documents; only sums per class reach the driver.

    ``labels``: ``doc_id`` and ``label`` (0 or 1; other values and nulls are ignored).  None if a class
    has no document.
    """
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
    rows = (described.join(labels.where("label IN (0, 1)").select("doc_id", "label"), "doc_id").groupBy("label")
            .agg(F.count("*"), *(F.sum(name) for name in FEATURES),
                 *(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in pairs)).orderBy("label").collect())
    if len(rows) < 2:
        return None
    table = np.array([row[1:] for row in rows], float)
    n, squares = len(FEATURES), np.zeros((2, len(FEATURES), len(FEATURES)))
    for k, (i, j) in enumerate(pairs):
        squares[:, i, j] = squares[:, j, i] = table[:, 1 + n + k]
    return QuadraticDiscriminant.from_moments(table[:, 0], table[:, 1:1 + n], squares)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``labels`` (``doc_id``, ``label``) marks good documents with 1 and bad ones with 0.  A fifth of all
    documents, those whose ``doc_id`` has a checksum divisible by five, never serves to fit; it shows
    how good the scores are.  Returns per row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0 to 1,
    higher for better; null and empty texts count as texts without words) and ``predicted`` (1 from
    ``threshold`` on).  If the labels lack one of the classes, all scores are 0.5.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    described = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _describe, "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES)), "text-features")
    model = fit(described.where(~held_out), labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch.column(name).to_numpy() for name in FEATURES])
            values = model.scores(rows) if model else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)], ["doc_id", "score"])

    return (described.mapInArrow(score, "doc_id long, score double")
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
