"""URL filtering against dated block lists, as the lists stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(changes: DataFrame) -> DataFrame:
    """Intervals in which list entries hold, from dated ``changes`` (``entry``, ``changed_at``, ``listed``).

    ``listed`` says whether the entry was put on the list or taken off it.  An interval starts at
    ``valid_from`` and ends before ``valid_to``, which is null while the entry stands.  An entry put on
    and taken off at the same time is on the list; rows with a null are ignored.
    """
    times = (changes.where("entry IS NOT NULL AND changed_at IS NOT NULL AND listed IS NOT NULL")
             .groupBy(F.lower(F.trim("entry")).alias("entry"), "changed_at").agg(F.max("listed").alias("listed")))
    by_time = Window.partitionBy("entry").orderBy("changed_at")
    turns = times.withColumn("was", F.lag("listed").over(by_time)).where("was IS NULL OR was != listed")
    return (turns.withColumn("valid_to", F.lead("changed_at").over(by_time)).where("listed")
            .select("entry", F.col("changed_at").alias("valid_from"), "valid_to"))


def entry_keys(url: Column) -> Column:
    """All entries that would cover a URL: its host, the domains above it, and the host with a
    slash and each leading part of the path, such as ``shop.example.org/`` and ``shop.example.org/sale/``."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    path = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*/([^?#]*)", 1)
    host = F.lower(F.regexp_replace(host, r"\.$", ""))
    labels, folders = F.split(host, r"\."), F.split(F.lower(path), "/")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(folders, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, 1, i + 1), "/"),
                                                       F.when(i + 1 < F.size(folders), "/").otherwise("")))
    return F.when(host != "", F.array_distinct(F.concat(domains, F.array(F.concat(host, F.lit("/"))), paths)))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge every capture (``page_id``, ``url``, ``fetched_at``; other columns are ignored).

    Returns per row of ``captures`` these three columns, ``blocked``, and of the longest entry that
    covers the URL and held at the fetch: ``entry`` and ``listed_since``.  Captures without a readable
    host or a fetch time are not blocked.  Each capture is looked up by all entries that would cover
    it, so the join is one on equal keys, and its matches are merged where they arise.
    """
    rows = (captures.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "fetched_at")
            .withColumn("entry", F.explode_outer(entry_keys(F.col("url")))))
    holds = (rows["entry"] == F.col("l.entry")) & (rows["fetched_at"] >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (rows["fetched_at"] < F.col("valid_to")))
    found = rows.join(validity(changes).alias("l"), holds, "left").select(
        "row", "page_id", "url", "fetched_at",
        F.when(F.col("valid_from").isNotNull(), F.struct(F.length("l.entry").alias("size"), F.col("l.entry").alias("entry"),
                                                         F.col("valid_from").alias("since"))).alias("match"))
    return (found.groupBy("row", "page_id", "url", "fetched_at").agg(F.max("match").alias("match"))
            .select("page_id", "url", "fetched_at", F.col("match").isNotNull().alias("blocked"),
                    F.col("match.entry").alias("entry"), F.col("match.since").alias("listed_since")))
