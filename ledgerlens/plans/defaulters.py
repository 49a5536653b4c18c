"""Links of every order to orders that were in default when it was placed.

Links that few defaulted orders share are joined pair by pair.  Where very many share one, such as a
device in a shop, their order pairs would grow with the square of its orders.  There a scan over time keeps
the set of orders in default as bits and hands every order the bits of its moment, so that the sets of
several links can still be united exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.normalize import address_norm, id_card_norm, phone_norm
from ledgerlens.operators.numbering import global_row_number
from ledgerlens.plans.analytics import distinct_orders, login_devices, person_accounts
from ledgerlens.plans.facts import current_instalments
from ledgerlens.session import shared_dir
from ledgerlens.sources.tables import Sources

DEFAULT_DAYS = 30
PAIRED_DEFAULTS = 1_000  # a link with more spans of default than this is scanned instead of joined
BLOCK = 32_768  # defaulted orders whose bits Spark keeps in one bitmap
SCANNED_ORDERS = 100_000  # orders that one task takes through the spans of a link
FOREVER = "9999-12-31 00:00:00"


def default_spans(src: Sources) -> DataFrame:
    """When each order was in default: ``trade_no``, ``dt_created``, ``since`` (included) and ``until`` (not included).

    An order is in default while an instalment due at least ``DEFAULT_DAYS`` days ago is unpaid, but
    not yet at the moment it is placed.  The spans of an order do not overlap.
    """
    due = current_instalments(src).select(
        F.col("main_trade_no").alias("trade_no"), F.date_add("debit_date", DEFAULT_DAYS).cast("timestamp_ntz").alias("since"),
        F.when(F.col("is_finished") == 0, F.lit(FOREVER).cast("timestamp_ntz")).otherwise(F.col("finished_time")).alias("until"))
    spans = (due.join(distinct_orders(src).select("trade_no", "dt_created"), "trade_no")
             .withColumn("since", F.greatest("since", F.expr("dt_created + INTERVAL '0.000001' SECOND"))).where("since < until"))
    in_order = Window.partitionBy("trade_no").orderBy("since", "until")
    before = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("apart", F.coalesce((F.col("since") > before).cast("int"), F.lit(0)))
            .withColumn("span", F.sum("apart").over(in_order)).groupBy("trade_no", "dt_created", "span")
            .agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("span"))


def order_links(src: Sources) -> DataFrame:
    """What can link an order to others: ``trade_no``, ``user_id``, ``dt_created``, ``kind``, ``value`` and ``seen``.

    ``seen`` is when the account first logged in on a device, null for other kinds.  Orders of one
    account share its persons, so the account itself is a link only where it has none.
    """
    orders = distinct_orders(src).select("trade_no", "user_id", "dt_created")
    never = F.lit(None).cast("timestamp_ntz").alias("seen")
    persons = orders.select("user_id").distinct().join(person_accounts(src), "user_id", "left").select(
        "user_id", F.lit("person").alias("kind"),
        F.coalesce(F.concat(F.lit("person "), "risk_user_id"), F.concat(F.lit("account "), "user_id")).alias("value"), never)
    details = src.user_details.select(F.col("id_user").alias("user_id"), F.explode(F.create_map(
        F.lit("phone"), phone_norm("regphone"), F.lit("id_card"), id_card_norm("identi_card"))).alias("kind", "value"), never)
    devices = (login_devices(src.logins).groupBy("user_id", F.lit("device").alias("kind"),
                                                 F.concat_ws(" ", "device_kind", "device_id").alias("value"))
               .agg(F.min("dt_created").alias("seen")))
    by_account = persons.union(details.distinct()).union(devices).where("value IS NOT NULL")
    addresses = src.delivery_addresses.select("trade_no", F.lit("address").alias("kind"), address_norm("address").alias("value"), never)
    columns = ["trade_no", "user_id", "dt_created", "kind", "value", "seen"]
    return (orders.join(by_account, "user_id").select(columns)
            .union(orders.join(addresses.where("value IS NOT NULL").distinct(), "trade_no").select(columns)))


def _sets_at_orders(size: int):
    """For each order, the bits of the orders of one block (of ``size``) in default at its moment.

    Rows come by link, block and time.  Those without a ``trade_no`` begin or end a span of default.
    """
    columns = ["kind", "value", "block", "part", "user_id", "change", "number", "trade_no"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        link = None
        for batch in batches:
            out = []
            for *key, user_id, change, number, trade_no in batch[columns].itertuples(index=False, name=None):
                if key != link:
                    link, members, of_account = key, np.zeros(size, bool), defaultdict(set)
                if trade_no is None:
                    members[number % size] = change > 0
                    (of_account[user_id].add if change > 0 else of_account[user_id].discard)(number % size)
                    continue
                found = members.copy()
                if key[0] != "person":
                    found[list(of_account.get(user_id, ()))] = False
                if found.any():
                    newest = key[2] * size + int(np.flatnonzero(found)[-1])
                    out.append((trade_no, key[0], key[2], np.packbits(found, bitorder="little").tobytes(), newest))
            yield pd.DataFrame(out, columns=["trade_no", "kind", "block", "bits", "newest"])

    return scan


def _scan_crowded(asked: DataFrame, spans: DataFrame, crowded: DataFrame) -> DataFrame:
    """Bits of defaulted orders for every order at a crowded link: ``trade_no``, ``kind``, ``block``, ``bits``, ``newest``."""
    link = ["kind", "value"]
    asked, spans = asked.join(crowded, link), spans.join(crowded, link).withColumn("block", F.expr(f"number DIV {BLOCK}"))
    parts = asked.groupBy(link).agg(F.ceil(F.count("*") / SCANNED_ORDERS).alias("parts"))
    turns = F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
                              F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))).alias("turn")
    changes = (spans.join(parts, link).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select(*link, "block", "part", "user_id", "number", F.lit(None).cast("string").alias("trade_no"), turns)
               .select(*link, "block", "part", "turn.at", "turn.change", "user_id", "number", "trade_no"))
    moments = (asked.join(parts, link).join(spans.select(*link, "block").distinct(), link)
               .select(*link, "block", F.pmod(F.xxhash64("trade_no"), "parts").alias("part"), F.col("dt_created").alias("at"),
                       F.lit(0).alias("change"), "user_id", F.lit(0).cast("long").alias("number"), "trade_no"))
    place = [*link, "block", "part"]
    return (changes.union(moments).repartition(*place)
            .sortWithinPartitions(*place, "at", F.col("trade_no").asc_nulls_first(), "change").drop("at")
            .mapInPandas(_sets_at_orders(BLOCK), "trade_no string, kind string, block long, bits binary, newest long"))


def known_defaulter_screening(src: Sources) -> DataFrame:
    """Screen every order for links to orders in default at the moment it was placed.

    Orders are linked by a person, or between different accounts by a registered phone, national ID,
    delivery address or login device.  Returns ``trade_no``, ``link_kind``, ``n_defaults`` (distinct orders in
    default) and ``latest_default`` (the one placed last), one row for each kind that has any.
    """
    shared_dir(src.spark)
    spans = default_spans(src).checkpoint()
    # The highest number is the order placed last; of several, the one with the smallest order number.
    numbers = global_row_number(spans.select("trade_no", "dt_created").distinct(), [F.asc("dt_created"), F.desc("trade_no")], "number")
    numbers = numbers.select("trade_no", F.col("number").cast("long").alias("number"))
    links = order_links(src).checkpoint()
    asked = links.where("seen IS NULL OR seen <= dt_created").drop("seen")
    spans = (links.join(spans.drop("dt_created"), "trade_no").join(numbers, "trade_no")
             .select("kind", "value", "user_id", "number", F.greatest("since", "seen").alias("since"), "until").where("since < until"))
    crowded = (spans.groupBy("kind", "value").agg(F.count("*").alias("n")).where(F.col("n") > PAIRED_DEFAULTS)
               .select("kind", "value").checkpoint())

    link = ["kind", "value"]
    few = spans.join(crowded, link, "left_anti").withColumnRenamed("user_id", "other")
    pairs = (asked.join(few, link).where("dt_created >= since AND dt_created < until AND (kind = 'person' OR user_id != other)")
             .select("trade_no", "kind", "number"))
    count = [F.countDistinct("number").alias("n_defaults"), F.max("number").alias("newest")]
    if crowded.isEmpty():
        found = pairs.groupBy("trade_no", "kind").agg(*count)
    else:
        pairs = pairs.checkpoint()
        sets = _scan_crowded(asked, spans, crowded).checkpoint()
        in_both = sets.select("trade_no", "kind").distinct()
        bits = (pairs.join(in_both, ["trade_no", "kind"]).groupBy("trade_no", "kind", F.expr(f"number DIV {BLOCK}").alias("block"))
                .agg(F.bitmap_construct_agg(F.col("number") % BLOCK).alias("bits"), F.max("number").alias("newest")))
        united = (sets.union(bits).groupBy("trade_no", "kind", "block")
                  .agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"), F.max("newest").alias("newest"))
                  .groupBy("trade_no", "kind").agg(F.sum("n").alias("n_defaults"), F.max("newest").alias("newest")))
        found = pairs.join(in_both, ["trade_no", "kind"], "left_anti").groupBy("trade_no", "kind").agg(*count).union(united)
    latest = numbers.select(F.col("number").alias("newest"), F.col("trade_no").alias("latest_default"))
    return found.join(latest, "newest").select("trade_no", F.col("kind").alias("link_kind"), "n_defaults", "latest_default")
