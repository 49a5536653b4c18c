"""Exact duplicate documents against a persistent index of text digests."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.linking import stored


def folded(text: Column) -> Column:
    """A text with A-Z lower-cased and every other character as it is; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # Lower-casing a text of ASCII characters changes A-Z alone, and is much faster.
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


class DigestIndex:
    """A table of the digests of all texts accepted so far, bucketed and sorted by digest.

    The files lie in ``folder`` and outlive the session; a later session opens them under any table
    ``name``, with the same number of ``buckets``.  Looking up new digests reads the index bucket by
    bucket, without a shuffle.  Buckets of several files are sorted again.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str = "text_digests", buckets: int = 64):
        self.spark, self.name = spark, name
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (text_sha256 STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {int(buckets)} BUCKETS LOCATION '{folder}'")

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` (``doc_id``, ``text``; other columns are ignored) and remember them.

        Texts are equal when identical after lower-casing A-Z; a null text counts as empty.  If the
        index knows a text, only the document that it names stays, which is there if a batch is added
        again; else the copy with the largest ``doc_id`` stays.  Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the document
        that stays), ``group_size`` (rows of ``docs`` with the text), ``kept`` and ``text_sha256``.
        Of rows repeated under one ``doc_id`` all count as kept.
        """
        digests = stored(docs.select(F.col("doc_id").cast("long"), F.sha2(folded(F.col("text")), 256).alias("text_sha256")),
                         "digests")
        groups = digests.groupBy("text_sha256").agg(F.max("doc_id").alias("last"), F.count("*").alias("group_size"))
        known = self.spark.table(self.name)
        new = stored(groups.join(known.hint("merge"), "text_sha256", "left_anti"), "new-digests")
        old = (groups.join(new.select("text_sha256"), "text_sha256", "left_anti")
               .join(known, "text_sha256").select("text_sha256", "group_size", "keep_id"))
        fresh = new.select("text_sha256", "group_size", F.col("last").alias("keep_id"))
        decided = stored(old.union(fresh), "decisions")
        new.select("text_sha256", F.col("last").alias("keep_id")).write.insertInto(self.name)
        return (digests.join(decided, "text_sha256")
                .select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
