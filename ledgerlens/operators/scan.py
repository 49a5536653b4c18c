"""Carry-forward scans (last non-NULL value so far, per key, in time order) across partitions.

A running ``last(..., ignorenulls)`` window puts all rows of a key on one task.  For keys too
large for that, the rows are range-partitioned and sorted by (key, order) so one key spans many
partitions; each partition reports a one-row summary (first key, last key, last value of its
last key), the driver chains those summaries into the value each partition inherits, and a
second pass fills every row.  The sorted rows are checkpointed so both passes see the same
partitions.  Summaries and carry-ins are one row per partition, so their size is bounded by the
partition count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import shared_dir


def _is_null(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def _summaries(key: str, value: str):
    def run(batches):
        pid = first_key = last_key = last_val = None
        has_val = started = False
        for pdf in batches:
            if pdf.empty:
                continue
            pid = int(pdf["_pid"].iloc[0])
            for k, v in zip(pdf[key].tolist(), pdf[value].tolist()):
                if not started:
                    first_key, started = k, True
                if k != last_key:
                    last_key, last_val, has_val = k, None, False
                if not _is_null(v):
                    last_val, has_val = v, True
        if pid is not None:
            yield pd.DataFrame({"_pid": [pid], "first_key": [first_key], "last_key": [last_key],
                                "last_val": [last_val], "has_val": [has_val]})
    return run


def _fill(key: str, value: str, out: str, carry: dict):
    def run(batches):
        cur_key = cur_val = None
        started = False
        for pdf in batches:
            if pdf.empty:
                continue
            if not started:
                cur_key, cur_val = carry.get(int(pdf["_pid"].iloc[0]), (None, None))
                started = True
            filled = []
            for k, v in zip(pdf[key].tolist(), pdf[value].tolist()):
                if k != cur_key:
                    cur_key, cur_val = k, None
                if not _is_null(v):
                    cur_val = v
                filled.append(cur_val)
            yield pdf.assign(**{out: pd.Series(filled, index=pdf.index, dtype=object)})
    return run


def carry_last(df: DataFrame, key: str, order_by: Sequence[Column], value: str, out: str,
               partitions: int | None = None) -> DataFrame:
    """``df`` plus ``out``: the last non-NULL ``value`` of the key up to each row in ``order_by`` order.

    Rows that tie in ``order_by`` take an arbitrary but consistent order among themselves.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, F.col(key), *order_by).sortWithinPartitions(F.col(key), *order_by)
               .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    key_type = ordered.schema[key].dataType
    val_type = ordered.schema[value].dataType
    summary_schema = T.StructType([T.StructField("_pid", T.IntegerType()), T.StructField("first_key", key_type),
                                   T.StructField("last_key", key_type), T.StructField("last_val", val_type),
                                   T.StructField("has_val", T.BooleanType())])
    rows = sorted(ordered.mapInPandas(_summaries(key, value), summary_schema).collect(), key=lambda r: r["_pid"])
    carry, cur_key, cur_val = {}, None, None
    for r in rows:  # one row per partition
        inherited = cur_val if r["first_key"] == cur_key else None
        carry[r["_pid"]] = (r["first_key"], inherited)
        if r["last_key"] == r["first_key"]:
            cur_val = r["last_val"] if r["has_val"] else inherited
        else:
            cur_val = r["last_val"] if r["has_val"] else None
        cur_key = r["last_key"]
    out_schema = T.StructType(list(ordered.schema.fields) + [T.StructField(out, val_type)])
    filled = ordered.mapInPandas(_fill(key, value, out, carry), out_schema)
    return filled.drop("_pid")


def carry_last_balanced(df: DataFrame, key: str, order_by: Sequence[Column], value: str, out: str) -> DataFrame:
    """``carry_last`` semantics: a window per key for ordinary keys, the distributed scan for keys
    holding very many rows (found by a bounded partial count; none found means the plain plan)."""
    from pyspark.sql import Window

    from ledgerlens.operators.joins import hot_key_values

    w = Window.partitionBy(key).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hot = hot_key_values(df, key)
    if not hot:
        return df.withColumn(out, F.last(value, ignorenulls=True).over(w))
    flag = F.col(key).isin(hot)
    cold = df.where(~flag).withColumn(out, F.last(value, ignorenulls=True).over(w))
    return cold.unionByName(carry_last(df.where(flag), key, order_by, value, out))
