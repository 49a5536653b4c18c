"""Left joins that stay balanced when one key holds a large share of the matching rows.

A left outer join keeps every row of the left side.  When one right-side key (a kiosk account's
logins, a person with thousands of orders) holds a large share of the rows, a plain shuffle join
sends all of them to one task, and adaptive skew splitting cannot help because only the
preserved (left) side of an outer join may be split.  ``left_join_balanced`` finds such hot keys
with a cheap partial aggregation, spreads their right-side rows over ``buckets`` salt values and
copies the (few) left rows of those keys to every salt.  Keys that are not hot join unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A key is hot when the right side holds at least this many rows for it.
HOT_KEY_ROWS = 200_000
# Upper bound on the number of hot keys tracked; the hot-key table is broadcast, so its size is
# bounded by this limit, not by the data.  Keys beyond the limit simply join unsalted.
MAX_HOT_KEYS = 10_000
SALT_BUCKETS = 64
# A left side with at most this many rows (counted before planning) is broadcast instead.
BROADCAST_LEFT_ROWS = 200_000
# Up to this many distinct keys, a small side's keys are also pushed into the other side's scan
# as a literal IN filter (Parquet row-group skipping, JDBC WHERE clauses).
LITERAL_KEYS = 1_000


def literal_keys(df: DataFrame, key: str, limit: int = LITERAL_KEYS) -> list | None:
    """The distinct non-NULL values of ``key`` when there are at most ``limit`` of them, else None."""
    values = [r[0] for r in df.select(key).where(F.col(key).isNotNull()).distinct().limit(limit + 1).collect()]
    return values if len(values) <= limit else None


def hot_keys(df: DataFrame, key: str, min_rows: int | None = None, limit: int = MAX_HOT_KEYS) -> DataFrame:
    """Keys of ``df`` with at least ``min_rows`` rows (at most ``limit`` of them)."""
    min_rows = HOT_KEY_ROWS if min_rows is None else min_rows
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot_key")).count()
    return (counts.where(F.col("count") >= min_rows).orderBy(F.col("count").desc(), "_hot_key")
            .limit(limit).select("_hot_key", F.lit(True).alias("_is_hot")))


def hot_key_values(df: DataFrame, key: str, min_rows: int | None = None, limit: int = MAX_HOT_KEYS) -> list:
    """The hot keys of ``df`` as a driver-side list (at most ``limit`` values, so bounded).

    Knowing them before planning lets a plan with no hot key stay exactly the plain plan.
    """
    return [r[0] for r in hot_keys(df, key, min_rows, limit).select("_hot_key").collect()]


def hot_table(spark: SparkSession, keys: list) -> DataFrame:
    """Known hot keys (accounts or persons) as the table that ``left_join_balanced`` takes."""
    return spark.createDataFrame([(k, True) for k in keys], "_hot_key bigint, _is_hot boolean")


def left_join_balanced(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       min_rows: int | None = None, buckets: int = SALT_BUCKETS,
                       max_hot_keys: int = MAX_HOT_KEYS, hot: DataFrame | None = None) -> DataFrame:
    """``left LEFT JOIN right ON left.left_key = right.right_key``, salted on hot right keys.

    Output columns: all of ``left`` then all of ``right``; column names must not clash.
    The result equals the plain left join row for row (as a multiset).
    """
    hot = F.broadcast(hot_keys(right, right_key, min_rows, max_hot_keys) if hot is None else hot)
    rcols = right.columns
    r = right.join(hot, F.col(right_key) == F.col("_hot_key"), "left")
    salt_r = F.when(F.col("_is_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in rcols]), F.lit(buckets))).otherwise(0)
    r = r.select(*[F.col(c) for c in rcols], salt_r.cast("int").alias("_salt_r"))

    lcols = left.columns
    l_ = left.join(hot, F.col(left_key) == F.col("_hot_key"), "left")
    salts = F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    l_ = l_.select(*[F.col(c) for c in lcols], F.coalesce(F.col("_is_hot"), F.lit(False)).alias("_l_hot"),
                   F.explode(salts).alias("_salt_l"))

    cond = (F.col(left_key) == F.col(right_key)) & (F.col("_salt_l") == F.col("_salt_r"))
    joined = l_.join(r, cond, "left")
    # A hot key always has matches, so copies of its left rows that met an empty salt bucket are
    # dropped; every other left row keeps its single (possibly unmatched) result.
    joined = joined.where(~F.col("_l_hot") | F.col("_salt_r").isNotNull())
    return joined.select(*[F.col(c) for c in lcols], *[F.col(c) for c in rcols])


def left_join_small_left(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                         keys: list | None = None) -> DataFrame:
    """``left LEFT JOIN right`` when ``left`` is known to be small (its row count was checked).

    The left side is broadcast into an inner join, so the right side streams through without a
    shuffle and a hot right key never concentrates on one task; left rows without any match come
    back from an anti join with NULL right columns.
    """
    rcols = right.columns
    if keys is None:
        keys = literal_keys(left, left_key)
    if keys is not None:
        right = right.where(F.col(right_key).isin(keys))
    matched = F.broadcast(left).join(right, F.col(left_key) == F.col(right_key), "inner")
    matched = matched.select(*[F.col(c) for c in left.columns], *[F.col(c) for c in rcols])
    hit = matched.select(F.col(left_key).alias("_hit")).distinct()
    unmatched = left.join(F.broadcast(hit), F.col(left_key) == F.col("_hit"), "left_anti")
    types = {f.name: f.dataType for f in right.schema.fields}
    unmatched = unmatched.select(*[F.col(c) for c in left.columns], *[F.lit(None).cast(types[c]).alias(c) for c in rcols])
    return matched.unionByName(unmatched)


def left_join_prefiltered(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                          keys: list | None = None) -> DataFrame:
    """``left LEFT JOIN right`` for a checked-small ``left`` and a right side with few rows per key.

    The right side is first cut to the left side's keys by a broadcast semi join (evaluated where
    the right side is scanned), so only matching rows reach the join's shuffle.  Suited to
    lookups whose keys are near-unique on the right (accounts, products, addresses); a plan
    referencing ``left`` only once also keeps chains of such joins linear in size.
    """
    if keys is not None:
        cut = right.where(F.col(right_key).isin(keys))
    else:
        kdf = F.broadcast(left.select(F.col(left_key).alias("_k")).where(F.col("_k").isNotNull()).distinct())
        cut = right.join(kdf, F.col(right_key) == F.col("_k"), "left_semi")
    return left.join(cut, F.col(left_key) == F.col(right_key), "left")
