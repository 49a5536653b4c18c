"""Request sets: which orders a dossier job runs for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUEST_SCHEMA = T.StructType([T.StructField("trade_no", T.StringType(), True)])


def as_requests(spark: SparkSession, requests, orders: DataFrame | None = None) -> DataFrame:
    """Normalise a request argument to a DataFrame of distinct ``trade_no`` values.

    ``None`` means every order of ``orders``; a string is one order number (trimmed, compared as
    text, never spliced into SQL); an iterable of strings is a list; a DataFrame must have a
    ``trade_no`` column.  Duplicates collapse: requests are a set.
    """
    if requests is None:
        if orders is None:
            raise ValueError("default requests need the order table")
        df = orders.select("trade_no").where(F.col("trade_no").isNotNull())
    elif isinstance(requests, DataFrame):
        df = requests.select(F.col("trade_no").cast("string").alias("trade_no"))
    else:
        values = [requests] if isinstance(requests, str) else list(requests)
        rows = [(None if v is None else str(v).strip(),) for v in values]
        df = spark.createDataFrame(rows, REQUEST_SCHEMA)
    return df.where(F.col("trade_no").isNotNull()).distinct()


def filter_requested(df: DataFrame, requests: DataFrame, key: str, small: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``key`` is a requested order number, as a semi join.

    The request side is a distinct key set, so the semi join never multiplies rows.  When the
    caller has checked that the request set is small it is broadcast, so ``df`` is filtered where
    it is scanned; otherwise Spark's own size estimate decides between broadcast and shuffle.
    """
    keys = requests.select(F.col("trade_no").alias("_req"))
    if isinstance(small, dict) and small.get("trade_no") is not None:
        return df.where(F.col(key).isin(small["trade_no"]))  # a literal filter pushed into the scan
    if small:
        keys = F.broadcast(keys)
    return df.join(keys, F.col(key) == F.col("_req"), "left_semi")


def known_requests(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Requests that exist in the order table; only these get a dossier."""
    return requests.join(orders.select(F.col("trade_no").alias("_t")).distinct(),
                         F.col("trade_no") == F.col("_t"), "left_semi")
