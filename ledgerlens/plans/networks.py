"""Linked accounts, device rings and the customer contact graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.normalize import id_card_norm, phone_norm
from ledgerlens.operators.graph import connected_components, pagerank
from ledgerlens.plans.analytics import distinct_orders, login_devices, order_bad_flags, person_accounts
from ledgerlens.session import shared_dir
from ledgerlens.sources.tables import Sources


def linked_account_clusters(src: Sources) -> DataFrame:
    """Accounts grouped transitively by a shared person, registered phone or national ID."""
    nodes = (src.rental_orders.select(F.col("user_id").alias("node"))
             .unionByName(src.identity_map.select(F.col("user_id").alias("node")))
             .unionByName(src.user_details.select(F.col("id_user").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    by_person = src.identity_map.select(F.col("user_id").alias("node"),
                                        F.concat(F.lit("p:"), F.col("risk_user_id").cast("string")).alias("key"))
    ud = src.user_details.where(F.col("id_user").isNotNull())
    by_phone = ud.select(F.col("id_user").alias("node"), F.concat(F.lit("t:"), phone_norm("regphone")).alias("key"))
    by_card = ud.select(F.col("id_user").alias("node"), F.concat(F.lit("c:"), id_card_norm("identi_card")).alias("key"))
    links = by_person.unionByName(by_phone).unionByName(by_card).where(F.col("node").isNotNull())
    comp = connected_components(nodes, links)
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(size, "component").select(F.col("node").alias("user_id"), F.col("component").alias("cluster_id"),
                                               "cluster_size")


def device_account_components(src: Sources) -> DataFrame:
    """Accounts joined through shared login devices, for components of two or more accounts."""
    d = login_devices(src.logins).where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("node"), F.concat_ws(":", "device_kind", "device_id").alias("key")).distinct()
    comp = connected_components(d.select("node"), d)
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")).where(F.col("component_size") >= 2)
    return comp.join(size, "component").select(F.col("node").alias("user_id"), F.col("component").alias("component_id"),
                                               "component_size")


def direct_contacts(src: Sources) -> DataFrame:
    """Distinct (src, dst) person pairs: a contact phone of ``src`` is the registered phone of an
    account mapped to ``dst`` (``src != dst``)."""
    phones = src.phone_contacts.select(F.col("risk_user_id").alias("src"), phone_norm("contact_phone").alias("phone")).where(
        F.col("src").isNotNull() & F.col("phone").isNotNull()).distinct()
    reg = src.user_details.select(phone_norm("regphone").alias("phone"), F.col("id_user").alias("user_id")).where(
        F.col("phone").isNotNull()).distinct()
    owners = reg.join(person_accounts(src), "user_id").select("phone", F.col("risk_user_id").alias("dst")).distinct()
    return phones.join(owners, "phone").where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def bad_persons(src: Sources) -> DataFrame:
    bad_orders = order_bad_flags(src).where("is_bad").select("trade_no")
    o = distinct_orders(src).select("trade_no", "user_id")
    return (bad_orders.join(o, "trade_no").join(person_accounts(src), "user_id")
            .select(F.col("risk_user_id").alias("person")).distinct())


def contact_network_counts(src: Sources) -> DataFrame:
    """Direct and second-degree contacts per person that are customers, and how many are bad.

    The second degree is the distinct set of contacts' contacts (minus the person and the direct
    contacts); it is built from two-hop paths, so its cost follows the sum over persons of
    in-degree times out-degree.
    """
    shared_dir(src.spark)
    d1 = direct_contacts(src).checkpoint(eager=True)
    bad = bad_persons(src).withColumn("is_bad", F.lit(1))
    two = (d1.select("src", F.col("dst").alias("mid"))
           .join(d1.select(F.col("src").alias("mid"), F.col("dst").alias("far")), "mid")
           .where(F.col("far") != F.col("src")).select("src", "far").distinct())
    two = two.join(d1.select("src", F.col("dst").alias("far")), ["src", "far"], "left_anti")
    c1 = (d1.join(bad, d1.dst == bad.person, "left").groupBy("src")
          .agg(F.count(F.lit(1)).alias("n_order1"), F.count("is_bad").alias("n_order1_bad")))
    c2 = (two.join(bad, two.far == bad.person, "left").groupBy("src")
          .agg(F.count(F.lit(1)).alias("n_order2"), F.count("is_bad").alias("n_order2_bad")))
    people = src.phone_contacts.select(F.col("risk_user_id").alias("src")).where(F.col("src").isNotNull()).distinct()
    out = people.join(c1, "src", "left").join(c2, "src", "left")
    return out.select(F.col("src").alias("risk_user_id"),
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                        ("n_order1", "n_order1_bad", "n_order2", "n_order2_bad")])


def contact_graph_rank(src: Sources) -> DataFrame:
    """PageRank of persons in the direct-contact graph (damping 0.85)."""
    nodes = (src.identity_map.select(F.col("risk_user_id").alias("node"))
             .unionByName(src.phone_contacts.select(F.col("risk_user_id").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    edges = direct_contacts(src)
    ranks = pagerank(nodes, edges)
    return ranks.select(F.col("node").alias("risk_user_id"), "rank")
