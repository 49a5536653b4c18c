"""Spelling variants: words one edit away from a much more frequent word, found by an index of grams.

Grams have varying length.  A run of letters that very many words share says little, so it is
extended by the letters after it until it is rare enough or ``LONGEST`` letters long.  One edit changes
only the grams that cover its place.  If it can change ``k`` grams of a word, then any ``k + 1`` of the
word's grams include one that the other word has too, with the same letters before it or the same
after it.  So each word looks up the shortest lists of ``k + 1`` grams, and what it finds is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.linking import stored

LETTERS = r"A-Za-zÀ-ÿ"
SHORTEST, LONGEST = 3, 5
COMMON_GRAMS = 50_000  # at most as many of each length are extended; they are sent to all tasks
LEAST_COMMON = 50  # a gram of fewer words than this is not extended
END = "$"  # closes every word
PENDING_WORDS = 500_000  # distinct words that a task holds before it passes their counts on


def count_words(docs: DataFrame, least_length: int) -> DataFrame:
    """Occurrences ``n`` of every ``word`` of ``docs``: runs of Latin letters with A-Z in lower case.

    Words have at least ``least_length`` letters.  All rows count, also repeated ones; null texts have
    no words.
    """
    runs = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             ["word", "n"])
            found.clear()
            return out

        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(runs.findall((text or "").encode().lower().decode()))  # bytes change A-Z alone
                if len(found) > PENDING_WORDS:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def grams(word: str, common: set[str]) -> tuple[list[str], int]:
    """One gram for each place of a word, and how many of them a single edit can change at most."""
    closed, found = word + END, []
    for i in range(len(word)):
        size = SHORTEST
        while size < LONGEST and closed[i:i + size] in common and i + size < len(closed):
            size += 1
        found.append(closed[i:i + size])
    cover = [sum(i + len(found[i]) > place for i in range(max(0, place - LONGEST + 1), place + 1))
             for place in range(len(word))]
    return found, max(cover)


def _common_grams(words: DataFrame) -> set[str]:
    """The grams worth extending: those of very many words, a bounded number of each length."""
    closed, common = F.concat("word", F.lit(END)), set()
    for size in range(SHORTEST, LONGEST):
        starts = F.sequence(F.lit(1), F.length(closed) - size + 1)
        parts = words.select(F.explode(F.transform(starts, lambda i: F.substring(closed, i, F.lit(size)))).alias("gram"))
        counts = parts.groupBy("gram").agg(F.count("*").alias("n")).where(f"n >= {LEAST_COMMON}")
        common |= {row.gram for row in counts.orderBy(F.desc("n"), "gram").limit(COMMON_GRAMS).collect()}
    return common


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``; each word once) that differ by one letter more, less or other.

    Returns ``word``, ``near`` and ``near_n``, each pair in both directions.  Words need more than ``LONGEST``
    letters, so that no edit can change all of their grams.
    """
    common = words.sparkSession.sparkContext.broadcast(_common_grams(words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [grams(word, common.value) for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.list_(pa.string())),
                 pa.array([k for _, k in found], pa.int32())], ["word", "n", "grams", "changed"])

    indexed = words.select("word", "n").mapInArrow(index, "word string, n long, grams array<string>, changed int")
    places = indexed.select("word", "n", "changed", F.posexplode("grams").alias("place", "gram"))
    # A gram has two kinds of lists: of words with the same letters before it, and the same after it.
    # Texts with equal hashes share a list, which only adds words to verify.
    keys = F.array(F.xxhash64(F.lit("before"), F.concat(F.expr("left(word, place)"), "gram")),
                   F.xxhash64(F.lit("after"), F.expr(f"substring(concat(word, '{END}'), place + 1)")))
    entries = stored(places.select("word", "n", "changed", "place", F.explode(keys).alias("list")), "gram-index")
    sizes = entries.groupBy("list").agg(F.count("*").alias("size")).where("size > 1")
    cheapest = Window.partitionBy("word").orderBy("size", "place")
    # Lists of one word are left out of ``sizes``; they cost nothing and find nothing.
    asked = (entries.join(sizes, "list", "left").groupBy("word", "place")
             .agg(F.sum(F.coalesce("size", F.lit(0))).alias("size"), F.first("changed").alias("changed"),
                  F.collect_list(F.when(F.col("size").isNotNull(), F.col("list"))).alias("lists"))
             .withColumn("rank", F.row_number().over(cheapest)).where("rank <= changed + 1")
             .select("word", F.explode("lists").alias("list")))
    one_edit = "word != near AND abs(length(word) - length(near)) <= 1 AND levenshtein(word, near, 1) = 1"
    lists = entries.select("list", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return asked.join(lists, (asked.list == lists.list) & F.expr(one_edit)).select("word", "near", "near_n").distinct()


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the words of ``docs`` (``text``; other columns are ignored) by spelling.

    Words are those of ``count_words`` with at least ``least_count`` occurrences.  A word's ``form`` is the
    most frequent word one edit away, the first in code-point order of equally frequent ones, if it is
    at least ``ratio`` times as frequent as the word.  ``root`` is where following forms ends.  Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` (words one edit away) and ``form_n``, one row per word; an
    empty table gives none.
    """
    if least_length <= LONGEST or ratio < 2:
        raise ValueError(f"words need more than {LONGEST} letters, and forms to be more frequent than the word")
    words = stored(count_words(docs, least_length).where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    judged = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "forms")

    # Each round doubles the steps taken.  Counts grow by ``ratio`` with each step, so chains are short.
    roots = judged.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
