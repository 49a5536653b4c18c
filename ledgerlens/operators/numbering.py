"""Global row numbering without funnelling all rows through one task.

``Window.orderBy`` without a partition key moves every row to a single partition.  Here the rows
are range-partitioned and sorted by Spark's distributed sort, each partition's row count is
taken (one small row per partition), prefix sums of those counts give every partition its
offset, and each row's number is its partition offset plus its position in the partition.
The sorted table is checkpointed once so both uses see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def global_row_number(df: DataFrame, order_by: Sequence[Column], name: str = "row_no",
                      checkpoint: bool = True) -> DataFrame:
    """Add ``name`` numbering all rows from 1 in ``order_by`` order (a total order is expected)."""
    shared_dir(df.sparkSession)
    sorted_df = df.orderBy(*order_by).select(*df.columns, F.spark_partition_id().alias("_pid"),
                                              F.monotonically_increasing_id().alias("_mid"))
    if checkpoint:
        sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
                            .alias("_off"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    numbered = sorted_df.join(F.broadcast(offsets), "_pid")
    return numbered.select(*df.columns, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("int").alias(name))
