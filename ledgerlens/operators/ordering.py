"""Per-request ordering: deterministic row numbers and first-row picks.

Every sort is per request (``PARTITION BY request``) so the work spreads over tasks; an
unpartitioned window would run in one task.  Ties are broken by the remaining output columns so
that numbering is reproducible: rows that still tie are exact copies and are interchangeable.
NULLs sort last in both directions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import shared_dir


def asc(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def desc(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_last()


def order_spec(first: Sequence[Column], columns: Sequence[str]) -> list[Column]:
    """``first`` sort keys, then every remaining column ascending with NULLs last."""
    return list(first) + [asc(c) for c in columns]


# Groups with more rows than this are numbered by the distributed method instead of a window.
HOT_GROUP_ROWS = 2_000_000
# At most this many hot groups are tracked (the list is broadcast; its size is this bound).
MAX_HOT_GROUPS = 10_000


def hot_groups_by_size(df: DataFrame, partition_by: Sequence[str], min_rows: int | None = None) -> DataFrame:
    """Groups of ``df`` with more than ``min_rows`` rows (at most ``MAX_HOT_GROUPS`` of them)."""
    limit = HOT_GROUP_ROWS if min_rows is None else min_rows
    sizes = df.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("_group_rows"))
    return (sizes.where(F.col("_group_rows") > limit).orderBy(F.col("_group_rows").desc()).limit(MAX_HOT_GROUPS)
            .select(*partition_by))


def number_rows(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                name: str = "row_no", hot_groups: DataFrame | None = None) -> DataFrame:
    """Add ``name`` numbering each group's rows from 1 in ``order_by`` order.

    Ordinary groups are numbered by a window partitioned by the group, one group per task.
    ``hot_groups`` (a bounded set of group keys, for example the requests whose account holds a
    kiosk's logins) are split off and numbered with a distributed sort (``number_hot_groups``)
    so that no task receives a whole hot group.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    if hot_groups is None:
        return df.withColumn(name, F.row_number().over(w))
    hot = F.broadcast(hot_groups.select(*partition_by).distinct().limit(MAX_HOT_GROUPS).withColumn("_hot", F.lit(True)))
    tagged = df.join(hot, list(partition_by), "left")
    cold = tagged.where(F.col("_hot").isNull()).drop("_hot").withColumn(name, F.row_number().over(w))
    warm = tagged.where(F.col("_hot")).drop("_hot")
    return cold.unionByName(number_hot_groups(warm, partition_by, order_by, name))


def number_hot_groups(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                      name: str = "row_no") -> DataFrame:
    """Row numbers within groups, computed without gathering any group on one task.

    Rows are range-partitioned and sorted by (group, order) with Spark's distributed sort, so a
    large group spans many partitions.  Each (partition, group) run is counted (one small row
    per run), a window over those few rows gives each run its offset within its group, and a
    row's number is its run's offset plus its position in the run.  The sorted rows are
    checkpointed so that counting and numbering see the same partitions.
    """
    shared_dir(df.sparkSession)
    cols = df.columns
    keys = [F.col(c) for c in partition_by]
    ordered = df.orderBy(*keys, *order_by).select(
        *cols, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    ordered = ordered.checkpoint(eager=True)
    runs = ordered.groupBy("_pid", *partition_by).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*partition_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("_pid", *partition_by, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = ordered.join(runs, ["_pid", *partition_by])
    return numbered.select(*cols, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("int").alias(name))


def first_rows(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each partition in ``order_by`` order (planned as a group limit)."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
