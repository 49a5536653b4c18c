"""Source tables read from the catalog."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.plans.sections import login_history
from ledgerlens.sources.tables import SCHEMAS, load_sources, read_catalog_table, read_table
from tests.helpers import assert_same, spark_rows


def test_catalog_tables_get_the_declared_columns_and_types(spark, odd_dir):
    logins = read_table(spark, odd_dir, "logins")
    # As a warehouse may hold them: other case, other types, other order, a column more.
    stored = logins.select(F.lit("x").alias("batch"), *(F.col(c).alias(c.upper()) for c in reversed(logins.columns)))
    stored.withColumn("USER_ID", F.col("USER_ID").cast("string")).createOrReplaceTempView("warehouse_logins")
    found = read_catalog_table(spark, "warehouse_logins", "logins")
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in SCHEMAS["logins"]]
    assert_same(spark_rows(found), spark_rows(logins))
    src = load_sources(spark, odd_dir)
    few = [r.trade_no for r in src.rental_orders.limit(3).collect()]
    assert_same(spark_rows(login_history(load_sources(spark, odd_dir, logins=found), few)), spark_rows(login_history(src, few)))
