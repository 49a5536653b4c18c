"""Tables fed by streaming micro-batches, idempotent under replay.

Each micro-batch writes its rows into its own folder named after the batch id, replacing the
folder if the batch is replayed after a failure.  Spark commits a batch's offsets only after the
sink returns, so every batch is written at least once and, because a replay overwrites the same
folder, exactly once in effect.  Readers merge the batch folders by key (latest, min, sum) so
the table's logical content is an upsert of all batches.

Every ``FAN`` batches are merged into one folder of the next level, every ``FAN`` of those into one
of the level above, and so on.  A read takes the largest merged folders, so it touches a number of
folders that grows with the logarithm of the number of batches.  Only batches before the current
one are merged, which Spark never replays.  Folders that a merged one covers are not read again and
may be deleted by whoever owns the storage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.tables import SCHEMAS

FAN = 8


class BatchTable:
    """A table of batch folders; ``merge`` brings the rows of several batches to what readers need of them.

    Every batch has to be written, also one without rows: reads stop at the first that is missing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 merge: Callable[[DataFrame], DataFrame] = lambda rows: rows, partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.partition_by = partition_by or []

    def _root(self, level: int) -> str:
        return f"{self.path}/_merged_{level}" if level else self.path

    def _folder(self, level: int, last: int) -> str:
        """The folder of a batch, or at higher levels of the ``FAN ** level`` batches up to ``last``."""
        return f"{self._root(level)}/batch_id={last:012d}"

    def _exists(self, level: int, last: int) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._folder(level, last) + ("/_SUCCESS" if level else ""))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def folders(self, before: int | None = None, start: int = 0) -> list[tuple[int, int]]:
        """The fewest folders, as (level, last batch), that hold the batches from ``start`` up to, without, ``before``."""
        level, found = 0, []
        while self._exists(level + 1, start + FAN ** (level + 1) - 1):
            level += 1
        while level >= 0:
            last = start + FAN ** level - 1
            if (before is None or last < before) and self._exists(level, last):
                found.append((level, last))
                start = last + 1
            else:
                level -= 1
        return found

    def _write(self, rows: DataFrame, path: str) -> None:
        rows = rows.select(*[f.name for f in self.schema.fields])
        if self.partition_by:  # few files per value, several where a value has many rows
            rows = rows.hint("rebalance", *(F.col(c) for c in self.partition_by))
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store a batch, after merging those before it that fill a folder of a higher level."""
        level = 1
        while batch_id and batch_id % FAN ** level == 0:
            if not self._exists(level, batch_id - 1):
                rows = self._read(self.folders(batch_id, batch_id - FAN ** level))
                self._write(self.merge(rows), self._folder(level, batch_id - 1))
            level += 1
        self._write(df, self._folder(0, batch_id))

    def _read(self, folders: list[tuple[int, int]]) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])
        frames = [self.spark.read.schema(full).option("basePath", self._root(level)).parquet(
            *(self._folder(*folder) for folder in folders if folder[0] == level)).select(full.names)
            for level in sorted({level for level, _ in folders})]
        return reduce(DataFrame.union, frames) if frames else self.spark.createDataFrame([], full)

    def read(self, before: int | None = None) -> DataFrame:
        """All rows, or those of the batches ``before`` one, with the ``batch_id`` up to which they are merged."""
        return self._read(self.folders(before))


def stream_table(spark: SparkSession, source_dir: str, name: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one source table (files matching ``glob`` in ``source_dir``)."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", glob or f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_stream(df: DataFrame, handler, checkpoint: str, name: str, available_now: bool = True):
    """Run ``handler(batch_df, batch_id)`` for every micro-batch until the input is drained."""
    from ledgerlens.session import shared_dir

    shared_dir(df.sparkSession)  # handlers checkpoint intermediate batch results
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    q.awaitTermination()
    return q
