"""Operational-store reads over JDBC, filtered at the source and read in parallel.

The order filter is expressed as column predicates, never spliced into SQL text, so the JDBC
relation pushes it to the database as bound ``WHERE`` clauses.  For a large request set the read
is split into partitions on a numeric column so that every executor pulls a slice in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import SCHEMAS


def read_operational(spark: SparkSession, url: str, table: str, name: str,
                     properties: dict | None = None, partition_column: str | None = None,
                     lower_bound: int | None = None, upper_bound: int | None = None,
                     num_partitions: int | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read an operational table over JDBC with the declared column types.

    ``partition_column``/bounds/``num_partitions`` turn the read into parallel range scans.
    Filters applied to the result (for example ``isin`` on the order number) are pushed down into
    each partition's query by Spark's JDBC data source.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size)).option("pushDownPredicate", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    df = reader.load()
    schema = SCHEMAS[name]
    cols = {c.lower(): c for c in df.columns}
    return df.select([F.col(cols[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])
