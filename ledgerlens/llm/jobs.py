"""Corpus jobs over a folder of tables: each is a function of (spark, folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (byte_pairs, exact_dedup, licenses, line_dedup, mixing, near_dedup, packing, quality_classifier,
                            quality_rules, source_audit, token_files)
from ledgerlens.session import scratch_path

# Target shares of the training mix.  Sources of a language count alike.
MIX_WEIGHTS = {"domain": {"prose": 0.95, "tables": 0.05}, "lang": {"en": 0.55, "*": 0.15}}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it stays."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of five words or more, or as long without spaces, with the near-equal line that stays in its place."""
    return line_dedup.duplicate_lines(_table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts, added to a new digest index of this run."""
    path = scratch_path(spark, "digest-index")
    index = exact_dedup.DigestIndex(spark, path, "digests_" + path.rpartition("-")[2])
    return index.add(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score, learnt from the labelled documents."""
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality_classifier.score_quality(_table(spark, folder, "documents"), labels)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and the verdict of the quality rules."""
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality_rules.judge_quality(_table(spark, folder, "documents"), labels)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licences that its text states."""
    return licenses.scan_licences(_table(spark, folder, "documents"))


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file's content; by default the byte-level BPE in the folder TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and list what the files hold for each."""
    out = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), out, tokenizer_json(), end_id=0)
    return (token_files.read_token_files(spark, out)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents, with digests of the ids and of the text that comes back."""
    encoded = byte_pairs.encode_documents(_table(spark, folder, "documents"), tokenizer_json())
    return byte_pairs.decode_documents(encoded, tokenizer_json()).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source is from the others of its language, and its most over-represented terms."""
    return source_audit.audit_sources(_table(spark, folder, "documents"))


def packed_sequences(docs: DataFrame) -> DataFrame:
    """Documents packed into sequences of 2,048 tokens, one row per piece."""
    return packing.pack_documents(docs, tokenizer_json(), end_id=1, length=2048)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, and list the pieces with a checksum of their ids."""
    return (packed_sequences(_table(spark, folder, "documents"))
            .withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def domain(text: Column) -> Column:
    """``tables`` for a text in which one character in fifty or more is a column rule, else ``prose``."""
    rules = F.length(text) - F.length(F.replace(text, F.lit("|")))
    return F.when(50 * rules >= F.greatest(F.length(text), F.lit(1)), "tables").otherwise("prose")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Documents chosen by domain, language and source to the weights in ``MIX_WEIGHTS``."""
    levels = {"domain": domain(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix(docs, levels, MIX_WEIGHTS)


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the training mix, once for each epoch that uses them."""
    return mixed_documents(_table(spark, folder, "documents")).select("doc_id", "mix.*")
