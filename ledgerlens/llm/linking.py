"""Groups of linked items: connected components, and links found through shared buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import brief_shuffles, remove_folder, scratch_path

# Buckets are matched in up to MOST_PASSES parts of about PASS_ENTRIES rows or more, one after the other,
# so that only one part of them is on the shuffle disks at a time.
PASS_ENTRIES, MOST_PASSES = 2_000_000, 8


def _written(frame: DataFrame, path: str) -> DataFrame:
    with brief_shuffles(frame.sparkSession):
        frame.write.mode("append").option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read back, so that nothing before it runs again."""
    return _written(frame, scratch_path(frame.sparkSession, name))


@contextmanager
def stored_briefly(frame: DataFrame, name: str) -> Iterator[DataFrame]:
    """As ``stored``, but the files are removed at the end of the block."""
    path = scratch_path(frame.sparkSession, name)
    try:
        yield _written(frame, path)
    finally:
        remove_folder(frame.sparkSession, path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``) as ``node`` and ``component``, its smallest node.

    Alternates the large-star step, which links every larger neighbour of a node to the node's
    smallest neighbour, with the small-star step, which does so for the smaller ones, until the
    links are stars around the smallest nodes.  That takes about log(n) squared rounds at worst,
    also for long chains.  Only minima are aggregated, so a node may have any number of links.
    Nodes without links do not appear; rows with a null are ignored.
    """

    def pairs(frame: DataFrame, big: str, small: str) -> DataFrame:
        return frame.select(F.col(big).alias("a"), F.col(small).alias("b")).where("a != b")

    edges = pairs(links, "a", "b")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = pairs(both.where("b > a").join(least, "a"), "b", "low").distinct()
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(pairs(down.join(least, "a"), "b", "low").union(pairs(least, "a", "low")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    stars = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    return stars.union(stars.select("component", "component")).distinct()


def shared_buckets(entries: DataFrame) -> DataFrame:
    """The rows of ``entries`` (``bucket``, ``id``) whose bucket has several, with their number ``n``; stored."""
    passes = min(MOST_PASSES, 1 + entries.count() // PASS_ENTRIES)
    path = scratch_path(entries.sparkSession, "shared-buckets")
    for i in range(passes):
        part = entries.where(F.pmod("bucket", F.lit(passes)) == i)
        shared = _written(part.withColumn("n", F.count("*").over(Window.partitionBy("bucket"))).where("n > 1"), path)
    return shared


def group_by_buckets(shared: DataFrame, confirm: Callable[[DataFrame], DataFrame] | None = None,
                     search: Callable[[DataFrame], DataFrame] | None = None, sizes: DataFrame | None = None,
                     percent: int = 100) -> DataFrame:
    """Groups of items that share buckets and pass a test, as ``components`` returns them.

    ``shared``: rows (``bucket``, ``id``, ``n``) of ``shared_buckets``, several per item.  First every item is tested
    against the most central item of each of its buckets, the one that shares its buckets with most
    others, which joins a large group of like items with a few tests for each.
    Then, in buckets whose items are still in several groups, the items outside the largest group
    are tested against those of the other groups.  So no link that would join two groups is missed.

    Give one of two tests.  ``confirm`` takes pairs (``a``, ``b``) and returns those that are links.  It
    needs ``sizes`` (``id``, ``size``) and is spared pairs whose sizes differ by over ``percent`` of the larger.
    ``search`` makes no row per pair, so it suits large buckets: it takes rows (``bucket``, ``id``,
    ``own``, the item's group, and ``asks``), compares each item that asks with all others of its
    bucket, and returns links enough to join all groups that have a link between them.
    """
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    centres = stored(shared.join(company, "id").groupBy("bucket").agg(
        F.max_by("id", F.struct("company", "id")).alias("centre")), "centres")
    stars = stored(shared.join(centres, "bucket").where("id != centre")
                   .select("centre", "id", F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))
                   .dropDuplicates(["a", "b"]), "stars")
    if search:
        rays = stars.select(F.col("centre").alias("bucket"), "id", F.col("id").alias("own"), F.lit(False).alias("asks"))
        hubs = stars.select(F.col("centre").alias("bucket"), F.col("centre").alias("id"), F.col("centre").alias("own"),
                            F.lit(True).alias("asks")).distinct()
        links = stored(search(stored(rays.union(hubs), "star-members")), "links")
    else:
        links = stored(confirm(stars.select("a", "b")), "links")
    groups = components(links)

    members = (shared.where("n > 2").select("bucket", "id")
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("bucket", "id", F.coalesce("component", "id").alias("own")))
    members = stored(members, "members")
    largest = (members.groupBy("bucket", "own").agg(F.count("*").alias("n"))
               .groupBy("bucket").agg(F.max_by("own", F.struct("n", "own")).alias("main"), F.count("*").alias("groups"))
               .where("groups > 1").select("bucket", "main"))
    mixed = members.join(largest, "bucket").select("bucket", "id", "own", (F.col("own") != F.col("main")).alias("asks"))
    if search:
        more = stored(search(stored(mixed, "mixed")), "links")
    else:
        mixed = mixed.join(sizes, "id")
        outside = mixed.where("asks").select("bucket", F.col("id").alias("x"), F.col("own").alias("x_own"), F.col("size").alias("x_size"))
        rest = (outside.join(mixed, "bucket").where("x_own != own AND (NOT asks OR x < id)")
                .where(100 * F.abs(F.col("size") - F.col("x_size")) <= percent * F.greatest("size", "x_size"))
                .select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct()
                .join(stars, ["a", "b"], "left_anti"))
        more = stored(confirm(stored(rest, "pairs")), "links")
    return components(links.union(more)) if not more.isEmpty() else groups
