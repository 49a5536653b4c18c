"""Tokenised corpora as flat files of unsigned integers with 64-bit document offsets.

A corpus folder holds one set of files per task of the write, in ascending order of ``doc_id``:

* ``<name>.ids``: the token ids of all documents, back to back, unsigned 16 or 32 bits each;
* ``<name>.offsets``: where each document begins in that file, and its end, as 64-bit integers;
* ``<name>.docs``: the document ids as 64-bit integers.

The table ``manifest`` in the folder lists the files with the ids and documents that stand before
each of them, the prefix sums over the files.  File names are unique for each attempt of a task
and only those of the attempts that succeeded are listed, so a lost executor or a second attempt
leaves no mark on the result.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import encoder, text_groups

NO_ID = -(1 << 63)  # stands for a null doc_id in the files


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or as a URI such as hdfs:// or s3://."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), os.path.abspath(folder))


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, wide: bool = False) -> None:
    """Encode ``docs`` (``doc_id``, ``text``; other columns are ignored) into ``folder``.

    Every document gets ``end_id`` appended; a null or empty text is that id alone.  Repeated rows
    are written as often as they occur, rows without a ``doc_id`` come first.  Ids are stored in 16
    bits, or in 32 with ``wide``, which vocabularies over 65,536 entries need.
    """
    kind = "<u4" if wide else "<u2"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        encode, end = encoder(tokenizer_json).encode, np.array([end_id], "<u4").tobytes()
        shard = TaskContext.get().partitionId()
        name, sizes, docs_seen, ids_file = f"{shard:06d}-{uuid.uuid4().hex}", [np.zeros(1, np.int64)], [], None
        for batch in batches:
            if ids_file is None:
                store.create_dir(path, recursive=True)
                ids_file = store.open_output_stream(f"{path}/{name}.ids")
            docs_seen.append(batch.column(0).fill_null(NO_ID).to_numpy())
            texts = batch.column(1)
            for first, last in text_groups(texts.to_pylist()):
                ids = [x + end for x in encode([t or "" for t in texts.slice(first, last - first).to_pylist()])]
                sizes.append(np.array([len(x) // 4 for x in ids], np.int64))
                numbers = np.frombuffer(b"".join(ids), "<u4")
                if numbers.max() > np.iinfo(kind).max:
                    raise ValueError("the vocabulary needs wide ids")
                ids_file.write(numbers.astype(kind).tobytes())
        if ids_file is None:
            return
        ids_file.close()
        offsets = np.cumsum(np.concatenate(sizes))
        for suffix, values in (("offsets", offsets), ("docs", np.concatenate(docs_seen))):
            with store.open_output_stream(f"{path}/{name}.{suffix}") as out:
                out.write(values.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pylist([{"shard": shard, "name": name, "n_docs": len(offsets) - 1,
                                           "n_tokens": int(offsets[-1]), "id_bytes": int(kind[-1])}])

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "shard long, name string, n_docs long, n_tokens long, id_bytes long")
     .write.parquet(f"{folder}/files"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = docs.sparkSession.read.schema(
        "shard long, name string, n_docs long, n_tokens long, id_bytes long").parquet(f"{folder}/files")
    (files.withColumns({"first_token": F.coalesce(F.sum("n_tokens").over(before), F.lit(0)),
                        "first_doc": F.coalesce(F.sum("n_docs").over(before), F.lit(0))})
     .write.parquet(f"{folder}/manifest"))


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's numbers, memory-mapped; a remote file is first copied to a nameless local one."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)
    with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, kind, "r") if copy.tell() else np.zeros(0, kind)


def read_token_files(spark: SparkSession, folder: str, batch_tokens: int = 1 << 20) -> DataFrame:
    """The documents of a corpus folder: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit, as binary)."""
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for file in batch.to_pylist():
                ids = _mapped(store, f"{path}/{file['name']}.ids", f"<u{file['id_bytes']}")
                offsets = _mapped(store, f"{path}/{file['name']}.offsets", "<i8")
                docs = _mapped(store, f"{path}/{file['name']}.docs", "<i8")
                first = 0
                while first < len(docs):
                    last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + batch_tokens, "right")) - 1)
                    part, own = offsets[first:last + 1], np.array(docs[first:last])
                    data = np.asarray(ids[part[0]:part[-1]], "<u4").tobytes()
                    places = pa.py_buffer(((part - part[0]) * 4).astype(np.int32).tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, mask=own == NO_ID), pa.array(part[:-1] + file["first_token"]),
                         pa.array(np.diff(part)),
                         pa.Array.from_buffers(pa.binary(), last - first, [None, places, pa.py_buffer(data)])],
                        ["doc_id", "start", "n_tokens", "ids"])
                    first = last

    return (manifest.repartition(max(1, manifest.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
