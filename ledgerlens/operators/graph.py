"""Graph operators on DataFrames: connected components and PageRank.

Both iterate joins and aggregations until a fixed point.  Every round's state is checkpointed to
the shared checkpoint folder, so lineage stays one round deep and a lost executor only
recomputes the current round.  Aggregations run with map-side partial aggregation, so a key
touching very many nodes (a kiosk device, a shared phone) costs a handful of partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import shared_dir


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Components of nodes linked through shared keys.

    ``nodes``: column ``node`` (bigint).  ``memberships``: columns ``node`` and ``key`` (string);
    two nodes are linked when they share a key.  Returns ``(node, component)`` where
    ``component`` is the smallest node id of the node's component.

    Each round gives every node the smallest label among its keys' nodes, hands that label to the
    node that the old label names, and then follows labels one step further.  So whole groups
    merge at once, and long chains need few rounds.  Labels only fall, so the rounds end.
    """
    shared_dir(nodes.sparkSession)
    edges = memberships.select("node", "key").where(F.col("key").isNotNull()).distinct().checkpoint(eager=True)
    labels = nodes.select("node").distinct().select("node", F.col("node").alias("label")).checkpoint(eager=True)
    changed = True
    while changed:
        key_min = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("kmin"))
        via_keys = edges.join(key_min, "key").groupBy("node").agg(F.min("kmin").alias("kmin"))
        seen = labels.join(via_keys, "node", "left").select("node", "label", F.least("label", "kmin").alias("low"))
        roots = seen.groupBy(F.col("label").alias("node")).agg(F.min("low").alias("root_low"))
        step = (seen.join(roots, "node", "left")
                .select("node", F.col("label").alias("old"), F.least("low", "root_low").alias("label")))
        jump = step.select(F.col("node").alias("_via"), F.col("label").alias("_jump"))
        labels = (step.join(jump, step.label == jump._via, "left")
                  .select("node", "old", F.least("label", "_jump").alias("label")).checkpoint(eager=True))
        changed = not labels.where("label != old").isEmpty()
        labels = labels.drop("old")
    return labels.select("node", F.col("label").alias("component"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-6,
             max_rounds: int = 300, checkpoint_every: int = 5) -> DataFrame:
    """PageRank of ``nodes`` (column ``node``) over directed ``edges`` (``src``, ``dst``).

    Ranks sum to 1; the rank of nodes without out-edges is spread evenly over all nodes.
    Iterates until no rank changes by more than the part ``tol`` of itself, so small ranks in a
    large graph are as exact as large ones; raises an error if ``max_rounds`` do not suffice.
    """
    shared_dir(nodes.sparkSession)
    e = edges.select("src", "dst").distinct().checkpoint(eager=True)
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    e = e.join(outdeg, "src").checkpoint(eager=True)
    sinks = F.col("src").isNull().alias("sink")
    v = nodes.select("node").distinct()
    v = v.join(e.select("src").distinct(), F.col("node") == F.col("src"), "left").select("node", sinks).checkpoint(eager=True)
    n, n_sinks = v.agg(F.count(F.lit(1)), F.count_if("sink")).first()
    if not n:
        return v.select("node", F.lit(0.0).alias("rank"))
    ranks, dangling = v.withColumn("rank", F.lit(1.0 / n)), n_sinks / n
    for i in range(1, max_rounds + 1):
        inflow = (e.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                  .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") / F.col("deg")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))
        nxt = ranks.join(inflow, "node", "left").select("node", "sink", new.alias("rank"), F.col("rank").alias("old"))
        nxt = nxt.checkpoint(eager=True) if i % checkpoint_every == 0 else nxt.persist()
        change, dangling = nxt.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")),
                                   F.coalesce(F.sum(F.when(F.col("sink"), F.col("rank"))), F.lit(0.0))).first()
        ranks.unpersist()
        ranks = nxt
        if change <= tol:
            result = ranks.select("node", "rank").checkpoint(eager=True)
            ranks.unpersist()
            return result
    raise RuntimeError(f"ranks did not converge in {max_rounds} rounds")
