"""Whole-table derivations the dossier relies on, run over every row of a source table.

They expose the dossier's building blocks as their own jobs: decoded order codes, national-ID
facts, the deposit ratio, flattened risk profiles, phone-book numbering, the latest profile and
declared contact per person, the current instalment state and the one-hop related-order counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.codes import decode_channel, decode_new_user, decode_order_type, decode_trade_status
from ledgerlens.functions.identity import age_years, id_birth_date, id_gender
from ledgerlens.functions.money import freeze_rate
from ledgerlens.functions.profile_json import with_profile_fields
from ledgerlens.operators.ordering import asc, desc, first_rows, number_rows
from ledgerlens.sources.tables import Sources

AS_OF = dt.date(2019, 8, 14)


def decode_order_codes(src: Sources) -> DataFrame:
    """Every order row with its channel, rental type, new-customer and status labels."""
    o = src.rental_orders
    return o.select("trade_no", decode_channel("channel_id").alias("channel_name"),
                    decode_order_type("order_type").alias("order_type"),
                    decode_new_user("is_new_user_submmit").alias("is_new_user"),
                    decode_trade_status("status").alias("trade_status"))


def national_id_facts(src: Sources, as_of: dt.date = AS_OF) -> DataFrame:
    """Every account row with the birth date, age and sex read from its national ID."""
    u = src.user_details.select("id_user", "identi_card")
    birth = id_birth_date("identi_card")
    return u.select("id_user", "identi_card", birth.alias("birth_date"),
                    age_years(birth, as_of).alias("age"), id_gender("identi_card").alias("gender"))


def deposit_freeze_rate(src: Sources) -> DataFrame:
    """Every order row with the frozen share of the device value."""
    o = src.rental_orders
    return o.select("trade_no", "freeze_cash", "cash", freeze_rate().alias("freeze_rate"))


def risk_profile_flatten(src: Sources) -> DataFrame:
    """Every stored risk profile (malformed and NULL ones included) as 55 text fields."""
    rp = src.risk_profiles.select("uid", "dt_created", "content")
    return with_profile_fields(rp, "content", ["uid", "dt_created"])


def phone_book_numbering(src: Sources) -> DataFrame:
    """Each person's uploaded phone-book entries numbered from 1 by update time, then name, phone."""
    book = src.phone_contacts.where(F.col("source") == "book").select(
        "risk_user_id", "contact_name", "contact_phone", "dt_recorded")
    from ledgerlens.operators.joins import hot_key_values

    hot = hot_key_values(book, "risk_user_id")  # persons whose book is too large for one task
    hot_df = src.spark.createDataFrame([(h,) for h in hot], "risk_user_id long") if hot else None
    numbered = number_rows(book, ["risk_user_id"], [asc("dt_recorded"), asc("contact_name"), asc("contact_phone")],
                           name="id", hot_groups=hot_df)
    return numbered.select("risk_user_id", "id", "contact_name", "contact_phone", "dt_recorded")


def latest_risk_profile(src: Sources) -> DataFrame:
    """Each person's newest stored profile; ties go to the smallest content text."""
    rp = src.risk_profiles.where(F.col("uid").isNotNull()).select("uid", "dt_created", "content")
    return first_rows(rp, ["uid"], [desc("dt_created"), asc("content")])


def latest_declared_contact(src: Sources) -> DataFrame:
    """Each person's most recently declared contact; ties by name, then phone."""
    d = src.phone_contacts.where(F.col("source") == "declared").select(
        "risk_user_id", "dt_recorded", "contact_name", "contact_phone")
    return first_rows(d, ["risk_user_id"], [desc("dt_recorded"), asc("contact_name"), asc("contact_phone")])


def current_instalments(src: Sources, keep_deleted: bool = False) -> DataFrame:
    """The current state of every instalment row: its latest version per ``id``.

    Exact repeats collapse first; soft-deleted rows are dropped unless ``keep_deleted``.
    """
    pp = src.pay_plan.where(F.col("id").isNotNull())
    cur = first_rows(pp, ["id"], [desc("dt_updated")] + [asc(c) for c in pp.columns if c not in ("id", "dt_updated")])
    return cur if keep_deleted else cur.where(F.col("is_delete") != 1)


def repayment_status_per_order(src: Sources, as_of: dt.date = AS_OF) -> DataFrame:
    """Per order: instalments, due, paid, unpaid overdue, worst overdue days, first unpaid due date."""
    cur = current_instalments(src)
    due = F.col("debit_date") < F.lit(as_of)
    unpaid = F.col("is_finished") == 0
    return cur.groupBy("main_trade_no").agg(
        F.count(F.lit(1)).alias("n_instalments"),
        F.count(F.when(due, 1)).alias("n_due"),
        F.count(F.when(F.col("is_finished") == 1, 1)).alias("n_paid"),
        F.count(F.when(unpaid & (F.col("overdue_days") > 0), 1)).alias("n_overdue"),
        F.coalesce(F.max("overdue_days"), F.lit(0)).alias("max_overdue_days"),
        F.min(F.when(unpaid & due, F.col("debit_date"))).alias("first_unpaid_due"))


def order_related_counts(src: Sources) -> DataFrame:
    """Per order: its persons, and the orders and accounts sharing one of those persons (one hop).

    Work is kept linear per person: distinct (person, order, account) triples are counted per
    person once, and each order sums over its (few) persons only when it has exactly one; orders
    with several persons take exact distinct counts over the union of their persons' orders.
    """
    orders = src.rental_orders.select("trade_no", "user_id").where(F.col("trade_no").isNotNull()).distinct()
    im = src.identity_map.select(F.col("user_id").alias("_u"), "risk_user_id").distinct()
    op = orders.join(im, orders.user_id == im._u, "inner").select("trade_no", "user_id", "risk_user_id").distinct()
    per_order_persons = op.groupBy("trade_no").agg(F.count("risk_user_id").alias("n_persons"))
    per_person = op.groupBy("risk_user_id").agg(F.count("trade_no").alias("p_orders"),
                                                F.countDistinct("user_id").alias("p_accounts"))
    single = (per_order_persons.where(F.col("n_persons") == 1).join(op, "trade_no")
              .join(per_person, "risk_user_id")
              .select("trade_no", "n_persons", F.col("p_orders").alias("n_related_orders"),
                      F.col("p_accounts").alias("n_related_accounts")))
    multi_orders = per_order_persons.where(F.col("n_persons") > 1)
    multi = (multi_orders.join(op.select("trade_no", F.col("risk_user_id").alias("p")), "trade_no")
             .join(op.select(F.col("risk_user_id").alias("p"), F.col("trade_no").alias("t2"), F.col("user_id").alias("u2")), "p")
             .groupBy("trade_no", "n_persons")
             .agg(F.countDistinct("t2").alias("n_related_orders"), F.countDistinct("u2").alias("n_related_accounts")))
    unmapped = (orders.select("trade_no").distinct().join(op.select("trade_no"), "trade_no", "left_anti")
                .select("trade_no", F.lit(0).cast("bigint").alias("n_persons"),
                        F.lit(0).cast("bigint").alias("n_related_orders"),
                        F.lit(0).cast("bigint").alias("n_related_accounts")))
    return single.unionByName(multi).unionByName(unmapped)
