"""How far the sources of a language diverge from each other, and in which terms.

Comparing all pairs of sources over all terms is a cube: source by source by term.  It is cut into
cells of bounded size, each owned by one task, which gets the slices of the two blocks of sources
and computes their partial divergences.  These are summed along the terms.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.linking import stored

TERMS = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"  # ASCII letters and all characters beyond ASCII
SCALE = 1_000_000_000  # probabilities are whole numbers of this fraction
SOURCES_PER_BLOCK, TERMS_PER_BLOCK = 32, 4096
PENDING_TERMS = 500_000  # distinct terms that a task holds before it passes their counts on


def count_terms(docs: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and ``term`` of ``docs``: occurrences ``n`` and documents ``n_docs``, in parts."""
    find = re.compile(TERMS).findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        pending = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (terms, docs_with) in found.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(terms.keys(), pa.string()),
                     pa.array(terms.values(), pa.int64()), pa.array([docs_with[t] for t in terms], pa.int64())],
                    ["lang", "source", "term", "n", "n_docs"])
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                terms = find(text.encode().lower().decode())  # bytes change A-Z alone
                if terms:
                    total, docs_with = found[lang, source]
                    pending -= len(total)
                    total.update(terms)
                    pending += len(total)
                    docs_with.update(set(terms))
                    if pending > PENDING_TERMS:
                        yield from flush()
                        pending = 0
        yield from flush()

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, n_docs long")


def _share(n: str, total: str) -> Column:
    """A term's probability with one added to every count; decimals hold the product exactly."""
    return F.expr(f"1 + CAST({n} + 1 AS DECIMAL(20, 0)) * {SCALE} DIV CAST(greatest({total} + n_terms, 1) AS DECIMAL(20, 0))")


def _excess(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) DIV {q}")


def _compare_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Partial divergences of the sources of one block from those of the other, in both directions.

    Rows without a term introduce the sources, with the probability of terms that they lack.
    """
    heads = cell[cell["term"].isna()]
    rest = cell[cell["term"].notna()]
    row_of = {source: i for i, source in enumerate(heads["source"])}
    columns, terms = pd.factorize(rest["term"])
    absent = heads["p"].to_numpy(np.int64)
    p = np.repeat(absent[:, None], len(terms), axis=1)
    p[rest["source"].map(row_of).to_numpy(np.int64), columns] = rest["p"].to_numpy(np.int64)
    blocks, names = heads["block"].to_numpy(), heads["source"].to_numpy()
    one_block = cell["low"].iloc[0] == cell["high"].iloc[0]
    parts = []
    for i in range(len(heads)):
        others = np.flatnonzero(names != names[i] if one_block else blocks != blocks[i])
        values = ((p[i] - p[others]) ** 2 // p[others]).sum(axis=1)
        parts.append(pd.DataFrame({"lang": cell["lang"].iloc[0], "source": names[i], "item": names[others], "value": values,
                                   "n_seen": len(terms), "p": absent[i], "q": absent[others]}))
    return pd.concat(parts)


def audit_sources(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language of ``docs`` (``lang``, ``source``, ``text``; other columns are ignored).

    Terms are runs of letters and characters beyond ASCII with A-Z in lower case; a language keeps those
    in at least ``least_docs`` of its documents.  Probabilities ``p`` and ``q`` have one added to each count,
    and a term adds ``(p - q)² / q`` to a divergence, all in whole numbers.  Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``: in part ``pair`` the divergence from every other source, in part
    ``term`` the ``top_terms`` terms that are most over-represented against the whole language.  Nulls count
    as empty texts and names, repeated rows as further documents.  A source without terms has pairs too.
    """
    clean = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    one_term = Window.partitionBy("lang", "term")
    kept = stored(
        count_terms(clean).repartition("lang", "term").groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
        .withColumns({"lang_docs": F.sum("n_docs").over(one_term), "lang_n": F.sum("n").over(one_term),
                      "counts": F.col("source") == F.max("source").over(one_term)})  # true in one row of each term
        .where(F.col("lang_docs") >= least_docs).drop("n_docs", "lang_docs"), "terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("counts").alias("n_terms"))
    sources = clean.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0)
    langs = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("n_terms").alias("n_terms"),
                                        F.count("*").alias("n_sources"))
    blocks = F.ceil(F.col("n_sources") / SOURCES_PER_BLOCK)
    sources = stored(sources.drop("n_terms").join(langs, "lang").withColumns({
        "blocks": blocks, "term_blocks": F.greatest(F.ceil(F.col("n_terms") / TERMS_PER_BLOCK), F.lit(1)),
        "block": F.pmod(F.xxhash64("source"), blocks)}), "sources")
    shares = kept.join(sources, ["lang", "source"]).withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")})

    slices = shares.select("lang", "source", "block", "blocks", F.pmod(F.xxhash64("term"), "term_blocks").alias("slice"), "term", "p")
    heads = sources.select("lang", "source", "block", "blocks", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("slice"),
                           F.lit(None).cast("string").alias("term"), _share("0", "total").alias("p"))
    cells = (slices.union(heads).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("lang", "source", "block", "slice", "term", "p", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    partial = cells.groupBy("lang", "low", "high", "slice").applyInPandas(
        _compare_cell, "lang string, source string, item string, value long, n_seen long, p long, q long")
    # Terms that neither block has add the same each.
    unseen = (F.col("n_terms") - F.col("n_seen")) * _excess("p", "q")
    pairs = (partial.groupBy("lang", "source", "item")
             .agg(F.sum("value").alias("value"), F.sum("n_seen").alias("n_seen"), F.first("p").alias("p"), F.first("q").alias("q"))
             .join(langs.select("lang", "n_terms"), "lang")
             .select("lang", "source", F.lit("pair").alias("part"), "item", (F.col("value") + unseen).alias("value")))
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         _excess("p", "q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))
