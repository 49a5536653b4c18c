"""Point-in-time (as-of) lookups: for each left row, the latest right row at or before its time.

Left and right rows of a key are merged into one time line and each left row takes the last
right row seen so far with a running ``last(..., ignorenulls)``, so the work is linear in the
key's rows (no pairing of every left row with every right row).  Keys holding very many rows are
carried forward by a distributed scan instead of one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.scan import carry_last_balanced


def as_of_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                 values: Sequence[str], tie_break: Sequence[Column] = ()) -> DataFrame:
    """``left`` plus a struct column ``asof`` holding ``values`` of the latest right row with
    ``right_time <= left_time`` for the same ``key`` (NULL when there is none).

    Among right rows at the same time, the one with the smallest ``tie_break`` values (NULLs
    last) wins.
    """
    lcols = left.columns
    payload = F.struct(*[F.col(v) for v in values], F.col(right_time).alias("asof_time"))
    r = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_k"), F.col(right_time).alias("_t"), F.lit(0).alias("_side"), payload.alias("_v"),
        *[tb.alias(f"_tb{i}") for i, tb in enumerate(tie_break)])
    null_v = F.lit(None).cast(r.schema["_v"].dataType)
    left_rows = left.where(F.col(key).isNotNull()).select(F.col(key).alias("_k"), F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
                            null_v.alias("_v"), *[F.lit(None).cast(r.schema[f"_tb{i}"].dataType).alias(f"_tb{i}")
                                                  for i in range(len(tie_break))],
                            F.struct(*[F.col(c) for c in lcols]).alias("_row"))
    r = r.withColumn("_row", F.lit(None).cast(left_rows.schema["_row"].dataType))
    merged = r.unionByName(left_rows)
    # Right rows at a given time sort before left rows at that time; among them the preferred
    # tie-break sorts last so that it is the one carried forward.
    order = [F.col("_t").asc(), F.col("_side").asc()] + [F.col(f"_tb{i}").desc_nulls_first() for i in range(len(tie_break))]
    carried = carry_last_balanced(merged, "_k", order, "_v", "asof").where(F.col("_side") == 1)
    out = carried.select("_row.*", "asof")
    unkeyed = left.where(F.col(key).isNull()).select(*lcols, null_v.alias("asof"))
    return out.unionByName(unkeyed)
