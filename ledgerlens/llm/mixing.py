"""Mixing a corpus to target weights over a tree such as domain, language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.linking import stored

KEY_BITS, BUCKET_BITS = 63, 12
BYTES_PER_TOKEN = 2.5  # of a byte-level vocabulary of 50,000 tokens, on prose in European languages


def _weight(level: str, weights: dict[str, float]) -> Column:
    value = F.lit(weights.get("*", 1.0))
    for name, weight in weights.items():
        value = F.when(F.col(level) == name, float(weight)).otherwise(value)
    return value


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float) -> DataFrame:
    """Share ``budget`` over ``leaves`` (``levels``, ``capacity``), from the top of the tree down.

    The children of a node get parts of its budget by their weights, but none more than all leaves
    below it can give.  What a child cannot use goes to its siblings by their weights; only what they
    cannot use either is left to the siblings of the node above.
    """
    given = leaves.withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        above = levels[:depth]
        node = given.withColumn("weight", _weight(level, weights.get(level, {})))
        node = node.groupBy(*above, level).agg(F.sum("capacity").alias("room"), F.first("budget").alias("whole"),
                                               F.first("weight").alias("weight")).where("weight > 0")
        # Children in the order in which a rising level of budget per weight fills them.
        siblings = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        order = siblings.orderBy(F.col("room") / F.col("weight"), level)
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        node = node.withColumn("level_here", (F.col("whole") - before) / open_weight)
        short = F.col("room") <= F.col("weight") * F.col("level_here")
        level_reached = F.max(F.when(~short, F.col("level_here"))).over(siblings)
        node = node.select(*above, level, F.when(short, F.col("room")).otherwise(F.col("weight") * level_reached).alias("budget"))
        given = given.drop("budget").join(node, [*above, level])
    return given


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], budget: float | None = None,
        most_epochs: int = 4, seed: int = 0, n_tokens: Column | None = None) -> DataFrame:
    """Choose documents so that the corpus has the target weights.

    ``levels`` names the levels of the tree from the top, with the expression that gives a document's
    place in each (null counts as ``''``); ``weights`` holds the weights of a level's values, ``'*'`` for
    all others, 1 by default, 0 for none of it.  ``budget`` is in tokens, that of all ``docs`` by default.
    ``n_tokens`` gives a document's tokens where they have been counted; by default they are estimated from the
    bytes of its text, which follow token counts more closely than words do and also hold without spaces.
    A leaf short of its budget repeats its documents in up to ``most_epochs`` epochs.  Each epoch has a
    seeded order of its own, and the last one ends before the document that would exceed the budget.

    Returns all columns of ``docs`` for the chosen documents, once for each epoch, and ``mix``, a struct of
    the levels, ``n_tokens`` and ``epoch``, which replaces any column of that name.  Leaves without a token give nothing.  Copies of a row are
    chosen together.
    """
    names = list(levels)
    if n_tokens is None:
        n_tokens = F.ceil(F.octet_length("text") / BYTES_PER_TOKEN)
    n_tokens = F.coalesce(n_tokens, F.lit(0)).cast("long")
    place = F.struct(*(F.coalesce(value.cast("string"), F.lit("")).alias(name) for name, value in levels.items()),
                     n_tokens.alias("n_tokens"))
    sizes = stored(docs.select("doc_id", place.alias("mix")).select("doc_id", "mix.*"), "mix-sizes")
    supply = sizes.groupBy(*names).agg(F.sum("n_tokens").alias("supply")).where("supply > 0")
    supply = stored(supply.withColumn("capacity", F.col("supply") * float(most_epochs)), "mix-supply")
    if budget is None:
        budget = supply.agg(F.sum("supply")).first()[0] or 0
    epochs = F.least(F.floor(F.col("budget") / F.col("supply")), F.lit(most_epochs))
    plan = stored(leaf_budgets(supply, names, weights, budget).withColumn("whole", epochs)
                  .withColumn("rest", F.col("budget") - F.col("whole") * F.col("supply")).select(*names, "whole", "rest"),
                  "mix-budgets")

    # The last epoch takes the documents up to a cut in its order.  Sums over ranges of the order find
    # the range with the cut, and only that range's documents are then summed one by one.
    key = lambda whole: F.shiftrightunsigned(F.xxhash64("doc_id", F.col(whole) + F.lit(seed).cast("long")), 64 - KEY_BITS)
    width = KEY_BITS - BUCKET_BITS
    keyed = sizes.join(plan, names).select(*names, "rest", "n_tokens", key("whole").alias("key")).withColumn(
        "range", F.shiftright("key", width))
    upto = Window.partitionBy(*names).orderBy("range")
    ranges = (keyed.groupBy(*names, "rest", "range").agg(F.sum("n_tokens").alias("n"))
              .withColumn("upto", F.sum("n").over(upto)).where("upto > rest").groupBy(*names)
              .agg(F.min(F.struct("range", (F.col("upto") - F.col("n")).alias("before"))).alias("cut")))
    ranges = stored(ranges.select(*names, "cut.*"), "mix-ranges")
    inside = keyed.join(ranges, [*names, "range"]).withColumn(
        "upto", F.col("before") + F.sum("n_tokens").over(Window.partitionBy(*names).orderBy("key")))
    last = inside.groupBy(*names, "range").agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("key"))).alias("last"))
    cuts = last.select(*names, F.coalesce("last", F.shiftleft("range", width) - 1).alias("cut"))
    plan = stored(plan.join(cuts, names, "left").select(F.struct(*names).alias("leaf"), "whole", F.coalesce(
        "cut", F.lit((1 << KEY_BITS) - 1)).alias("cut")), "mix-plan")

    placed = docs.withColumn("_place", place)
    leaf = F.struct(*(F.col(f"_place.{name}").alias(name) for name in names))
    copies = (F.col("p.whole") + (key("p.whole") <= F.col("p.cut")).cast("long")).cast("int")
    return (placed.join(plan.alias("p"), leaf == F.col("p.leaf"))
            .withColumn("_epoch", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))))
            .select(*(placed[c] for c in docs.columns if c != "mix"),
                    F.col("_place").withField("epoch", F.col("_epoch")).alias("mix")))
