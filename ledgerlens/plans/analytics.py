"""Portfolio and fraud analytics over the order book and its risk sources.

Identity conflicts, shared phones / IDs / devices / addresses, contact overlap, order velocity,
blacklist hits, overdue vintages, collection workload, approval and status mixes, product
demand, deposit coverage, point-in-time bureau scores and the daily collection queue.

Every aggregate pre-aggregates on the map side (distinct pairs first, then counts), so a hot key
(one kiosk account, one pickup point, one agent's phone) travels as a handful of partial rows
rather than as all of its raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import decode_channel, decode_trade_status, order_month
from ledgerlens.functions.money import freeze_rate
from ledgerlens.functions.normalize import address_norm, id_card_norm, phone_norm, strip_ws, trimmed_text
from ledgerlens.functions.profile_json import with_profile_fields
from ledgerlens.operators.numbering import global_row_number
from ledgerlens.operators.scan import carry_last_balanced
from ledgerlens.plans.facts import current_instalments, latest_risk_profile
from ledgerlens.sources.tables import Sources

AS_OF = dt.date(2019, 8, 14)
BLACKLIST_FIELDS = ("idcard_in_blacklist", "phone_in_blacklist", "in_p2p_blacklist", "in_court_blacklist",
                    "in_bank_blacklist")


def distinct_orders(src: Sources) -> DataFrame:
    """One row per order number (load copies of an order are identical rows)."""
    return src.rental_orders.where(F.col("trade_no").isNotNull()).dropDuplicates(["trade_no"])


def person_accounts(src: Sources) -> DataFrame:
    """Distinct (user_id, risk_user_id) pairs of the identity bridge."""
    return src.identity_map.select("user_id", "risk_user_id").distinct()


def identity_conflicts(src: Sources) -> DataFrame:
    """Accounts the bridge maps to two or more persons, with those persons ascending."""
    pairs = person_accounts(src)
    g = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_persons"),
                                     F.sort_array(F.collect_list("risk_user_id")).alias("persons"))
    return g.where(F.col("n_persons") >= 2).select("user_id", "n_persons", "persons")


def multi_account_persons(src: Sources) -> DataFrame:
    """Persons with two or more accounts and the distinct orders those accounts placed."""
    pairs = person_accounts(src)
    multi = pairs.groupBy("risk_user_id").agg(F.count(F.lit(1)).alias("n_accounts")).where(F.col("n_accounts") >= 2)
    orders = src.rental_orders.select("trade_no", "user_id").where(F.col("trade_no").isNotNull()).distinct()
    person_orders = (pairs.join(multi.select("risk_user_id"), "risk_user_id")
                     .join(orders, "user_id").select("risk_user_id", "trade_no").distinct()
                     .groupBy("risk_user_id").agg(F.count(F.lit(1)).alias("n_orders")))
    return (multi.join(person_orders, "risk_user_id", "left")
            .select("risk_user_id", "n_accounts", F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders")))


def shared_phone_accounts(src: Sources) -> DataFrame:
    """Normalised registered phones held by two or more accounts."""
    p = src.user_details.select(phone_norm("regphone").alias("phone"), "id_user").where(
        F.col("phone").isNotNull() & F.col("id_user").isNotNull()).distinct()
    g = p.groupBy("phone").agg(F.count(F.lit(1)).alias("n_accounts"), F.sort_array(F.collect_list("id_user")).alias("accounts"))
    return g.where(F.col("n_accounts") >= 2)


def shared_id_card_accounts(src: Sources) -> DataFrame:
    """Normalised national IDs on two or more accounts, and how many persons those accounts are."""
    ids = src.user_details.select(id_card_norm("identi_card").alias("id_card"), "id_user").where(
        F.col("id_card").isNotNull() & F.col("id_user").isNotNull()).distinct()
    shared = ids.groupBy("id_card").agg(F.count(F.lit(1)).alias("n_accounts")).where(F.col("n_accounts") >= 2)
    persons = (ids.join(shared.select("id_card"), "id_card")
               .join(person_accounts(src).withColumnRenamed("user_id", "id_user"), "id_user")
               .select("id_card", "risk_user_id").distinct()
               .groupBy("id_card").agg(F.count(F.lit(1)).alias("n_persons")))
    return (shared.join(persons, "id_card", "left")
            .select("id_card", "n_accounts", F.coalesce("n_persons", F.lit(0)).cast("bigint").alias("n_persons")))


def login_devices(logins: DataFrame) -> DataFrame:
    """(user_id, dt_created, device_kind, device_id) for every usable device of every login row.

    Device ids are trimmed; empty ids and all-zero advertising ids are ignored.
    """
    kinds = F.array(
        F.struct(F.lit("android").alias("kind"), trimmed_text("android_id").alias("id")),
        F.struct(F.lit("imei").alias("kind"), trimmed_text("imei").alias("id")),
        F.struct(F.lit("idfa").alias("kind"), trimmed_text("idfa").alias("id")))
    d = logins.select("user_id", "dt_created", F.explode(kinds).alias("d"))
    d = d.select("user_id", "dt_created", F.col("d.kind").alias("device_kind"), F.col("d.id").alias("device_id"))
    zero_idfa = (F.col("device_kind") == "idfa") & F.col("device_id").rlike("^[0-]+$")
    return d.where(F.col("device_id").isNotNull() & ~zero_idfa)


def shared_device_accounts(src: Sources, min_accounts: int = 3) -> DataFrame:
    """Devices seen in logins of ``min_accounts`` or more accounts."""
    d = login_devices(src.logins)
    per_account = d.groupBy("device_kind", "device_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("dt_created").alias("first_seen"), F.max("dt_created").alias("last_seen"))
    g = per_account.groupBy("device_kind", "device_id").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("n").alias("n_logins"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return g.where(F.col("n_accounts") >= min_accounts)


def login_province_spread(src: Sources, min_provinces: int = 3) -> DataFrame:
    """Account-days with logins from ``min_provinces`` or more provinces."""
    lg = src.logins.select("user_id", F.to_date("dt_created").alias("login_date"), trimmed_text("province").alias("province"))
    per = lg.groupBy("user_id", "login_date", "province").agg(F.count(F.lit(1)).alias("n"))
    g = per.groupBy("user_id", "login_date").agg(F.count("province").alias("n_provinces"), F.sum("n").alias("n_logins"))
    return g.where(F.col("n_provinces") >= min_provinces)


def delivery_address_reuse(src: Sources, min_persons: int = 3) -> DataFrame:
    """Normalised delivery addresses linked to ``min_persons`` or more distinct persons."""
    a = src.delivery_addresses.select(address_norm("address").alias("address_norm"), "trade_no").where(
        F.col("address_norm").isNotNull() & F.col("trade_no").isNotNull()).distinct()
    orders = src.rental_orders.select("trade_no", "user_id").distinct()
    persons = (a.join(orders, "trade_no").join(person_accounts(src), "user_id")
               .select("address_norm", "risk_user_id").distinct()
               .groupBy("address_norm").agg(F.count(F.lit(1)).alias("n_persons")))
    n_orders = a.groupBy("address_norm").agg(F.count(F.lit(1)).alias("n_orders"))
    return (persons.where(F.col("n_persons") >= min_persons).join(n_orders, "address_norm")
            .select("address_norm", "n_persons", "n_orders"))


def registered_phones(src: Sources) -> DataFrame:
    """(phone, id_user) for every account's normalised registered phone."""
    return src.user_details.select(phone_norm("regphone").alias("phone"), "id_user").where(
        F.col("phone").isNotNull() & F.col("id_user").isNotNull()).distinct()


def contact_registered_overlap(src: Sources) -> DataFrame:
    """Per person: distinct contact phones, and how many belong to another person's account."""
    pc = src.phone_contacts.where(F.col("risk_user_id").isNotNull())
    people = pc.select("risk_user_id").distinct()
    phones = pc.select("risk_user_id", phone_norm("contact_phone").alias("phone")).where(F.col("phone").isNotNull()).distinct()
    reg = registered_phones(src)
    own = person_accounts(src).select(F.col("user_id").alias("id_user"), "risk_user_id")
    # A contact phone is known when some account holding it is not one of this person's accounts.
    hits = phones.join(reg, "phone").join(own, ["id_user", "risk_user_id"], "left_anti").select("risk_user_id", "phone").distinct()
    n_contacts = phones.groupBy("risk_user_id").agg(F.count(F.lit(1)).alias("n_contacts"))
    n_known = hits.groupBy("risk_user_id").agg(F.count(F.lit(1)).alias("n_known"))
    return (people.join(n_contacts, "risk_user_id", "left").join(n_known, "risk_user_id", "left")
            .select("risk_user_id", F.coalesce("n_contacts", F.lit(0)).cast("bigint").alias("n_contacts"),
                    F.coalesce("n_known", F.lit(0)).cast("bigint").alias("n_known")))


def person_orders(src: Sources) -> DataFrame:
    """Distinct (risk_user_id, trade_no, user_id, dt_created) over the identity bridge."""
    o = distinct_orders(src).select("trade_no", "user_id", "dt_created")
    return o.join(person_accounts(src), "user_id").select("risk_user_id", "trade_no", "user_id", "dt_created")


def person_order_velocity(src: Sources, span_days: int = 30) -> DataFrame:
    """Per person: orders across accounts and the most orders within any ``span_days`` window.

    Computed from ranks, so a person with very many orders is never one task: with orders
    ranked by time, the orders up to time t number the highest rank among orders at t, and the
    orders before ``t - span`` number the rank of a probe event placed at ``t - span`` in the
    merged time line minus the probe's rank among the probes.  Ranks come from ``number_rows``,
    which numbers hot persons with a distributed sort.
    """
    from ledgerlens.operators.joins import hot_key_values
    from ledgerlens.operators.ordering import number_rows

    po = person_orders(src).select("risk_user_id", "trade_no", "dt_created").distinct()
    hot = hot_key_values(po, "risk_user_id")
    hot_df = src.spark.createDataFrame([(h,) for h in hot], "risk_user_id long") if hot else None
    ranked = number_rows(po, ["risk_user_id"], [F.col("dt_created").asc(), F.col("trade_no").asc()], "rn",
                         hot_groups=hot_df)
    upto = ranked.groupBy("risk_user_id", "dt_created").agg(F.max("rn").alias("n_upto"))
    probes = po.select("risk_user_id", "trade_no", (F.col("dt_created") - F.expr(f"INTERVAL {span_days} DAYS")).alias("t"),
                       F.lit(0).alias("kind"))
    events = probes.unionByName(po.select("risk_user_id", "trade_no", F.col("dt_created").alias("t"), F.lit(1).alias("kind")))
    merged = number_rows(events, ["risk_user_id"], [F.col("t").asc(), F.col("kind").asc(), F.col("trade_no").asc()],
                         "mrn", hot_groups=hot_df).where(F.col("kind") == 0).select("risk_user_id", "trade_no", "mrn")
    spans = (ranked.join(upto, ["risk_user_id", "dt_created"]).join(merged, ["risk_user_id", "trade_no"])
             .select("risk_user_id", (F.col("n_upto") - (F.col("mrn") - F.col("rn"))).alias("in_span")))
    return spans.groupBy("risk_user_id").agg(F.count(F.lit(1)).alias("n_orders"),
                                             F.max("in_span").cast("bigint").alias("max_orders_30d"))


def blacklist_profile_hits(src: Sources) -> DataFrame:
    """Persons whose latest risk profile reports a blacklist hit, with their order counts."""
    latest = with_profile_fields(latest_risk_profile(src), "content", ["uid"])
    hits = sum((F.when(F.col(c) == "true", 1).otherwise(0) for c in BLACKLIST_FIELDS), F.lit(0))
    flagged = latest.select(F.col("uid").alias("risk_user_id"), hits.cast("int").alias("n_hits")).where("n_hits >= 1")
    counts = (person_orders(src).select("risk_user_id", "trade_no").distinct()
              .groupBy("risk_user_id").agg(F.count(F.lit(1)).alias("n_orders")))
    return (flagged.join(counts, "risk_user_id", "left")
            .select("risk_user_id", "n_hits", F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders")))


def order_bad_flags(src: Sources, overdue_days: int = 30) -> DataFrame:
    """(trade_no, is_bad) for book orders with current instalments; bad = an unpaid one 30+ days overdue."""
    cur = current_instalments(src)
    flags = cur.groupBy(F.col("main_trade_no").alias("trade_no")).agg(
        F.max(F.when((F.col("is_finished") == 0) & (F.col("overdue_days") >= overdue_days), 1).otherwise(0)).alias("bad"))
    return flags.select("trade_no", (F.col("bad") == 1).alias("is_bad"))


def overdue_vintage_by_channel(src: Sources) -> DataFrame:
    """Share of orders now 30+ days overdue by sales channel and order month."""
    o = distinct_orders(src).select("trade_no", decode_channel("channel_id").alias("channel_name"),
                                    order_month("dt_created").alias("order_month"))
    j = o.join(order_bad_flags(src), "trade_no")
    g = j.groupBy("channel_name", "order_month").agg(F.count(F.lit(1)).alias("n_orders"),
                                                     F.count(F.when(F.col("is_bad"), 1)).alias("n_bad"))
    return g.withColumn("bad_rate", (F.col("n_bad") / F.col("n_orders")).cast("double"))


def collection_calls_distinct(src: Sources) -> DataFrame:
    return src.order_notes.where(F.col("kind") == "call").distinct()


def collection_agent_daily(src: Sources) -> DataFrame:
    """Calls made and distinct orders called per agent and day."""
    calls = collection_calls_distinct(src).withColumn("call_date", F.to_date("note_time"))
    return calls.groupBy("staff_name", "call_date").agg(F.count(F.lit(1)).alias("n_calls"),
                                                        F.countDistinct("trade_no").alias("n_orders"))


def calls_after_payoff(src: Sources) -> DataFrame:
    """Paid-off orders that still received collection calls after the last instalment was paid."""
    cur = current_instalments(src)
    paid = cur.groupBy(F.col("main_trade_no").alias("trade_no")).agg(
        F.min(F.when((F.col("is_finished") == 1) & F.col("finished_time").isNotNull(), 1).otherwise(0)).alias("all_paid"),
        F.max("finished_time").alias("paid_off_time")).where(F.col("all_paid") == 1).drop("all_paid")
    calls = collection_calls_distinct(src).select("trade_no", "note_time")
    after = calls.join(paid, "trade_no").where(F.col("note_time") > F.col("paid_off_time"))
    return after.groupBy("trade_no", "paid_off_time").agg(F.count(F.lit(1)).alias("n_calls_after"),
                                                          F.max("note_time").alias("last_call_time"))


def approval() -> Column:
    """The approval status without white space around it, in capitals; ``UNKNOWN`` where there is none."""
    norm = F.upper(strip_ws("approve_status"))
    return F.when(norm.isNull() | (norm == ""), "UNKNOWN").otherwise(norm)


def approval_mix_by_channel(src: Sources) -> DataFrame:
    """Approval outcomes per sales channel, status text normalised, with each outcome's share."""
    o = distinct_orders(src).select(decode_channel("channel_id").alias("channel_name"), approval().alias("approval"))
    g = o.groupBy("channel_name", "approval").agg(F.count(F.lit(1)).alias("n_orders"))
    total = F.sum("n_orders").over(Window.partitionBy("channel_name"))
    return g.withColumn("share", (F.col("n_orders") / total).cast("double"))


def status_by_month(src: Sources) -> DataFrame:
    """Lifecycle status mix per month of order creation."""
    o = distinct_orders(src).select(order_month("dt_created").alias("order_month"),
                                    decode_trade_status("status").alias("trade_status"))
    return o.groupBy("order_month", "trade_status").agg(F.count(F.lit(1)).alias("n_orders"))


def sku_demand_monthly(src: Sources) -> DataFrame:
    """Orders and device value per phone model and month."""
    o = distinct_orders(src).select("id_sku", "cash", order_month("dt_created").alias("order_month"))
    sk = src.skus.select("sku_id", trimmed_text("phone_type").alias("phone_type"))
    j = o.join(sk, o.id_sku == sk.sku_id, "left")
    g = j.groupBy("order_month", "phone_type").agg(F.count(F.lit(1)).alias("n_orders"), F.sum("cash").alias("total_cash"))
    return g.select("order_month", "phone_type", "n_orders",
                    F.coalesce(F.col("total_cash"), F.lit(0)).cast("decimal(28,2)").alias("total_cash"))


def deposit_coverage_by_channel(src: Sources) -> DataFrame:
    """Orders without deposit and the mean frozen share per sales channel."""
    o = distinct_orders(src).select(decode_channel("channel_id").alias("channel_name"), "freeze_cash",
                                    freeze_rate().alias("freeze_rate"))
    return o.groupBy("channel_name").agg(F.count(F.lit(1)).alias("n_orders"),
                                         F.count(F.when(F.col("freeze_cash") == 0, 1)).alias("n_no_deposit"),
                                         F.avg("freeze_rate").cast("double").alias("avg_freeze_rate"))


def bureau_score_at_order(src: Sources) -> DataFrame:
    """Each order's first-bureau score as known when it was placed (an as-of join per person).

    Orders and bureau checks of a person are merged into one time line, and each order takes the
    last check at or before it with a running ``last`` over the person's window, so the work is
    linear in the person's rows instead of pairing every order with every check.
    """
    o = distinct_orders(src).select("trade_no", "user_id", F.col("dt_created").alias("order_time"))
    op = o.join(person_accounts(src), "user_id").select("risk_user_id", "trade_no", "order_time")
    checks = src.credit_checks.where((F.col("source") == "bureau_a") & F.col("risk_user_id").isNotNull())
    ev_checks = checks.select(
        "risk_user_id", F.col("dt_created").alias("t"), F.lit(0).alias("kind"), F.lit(None).cast("string").alias("trade_no"),
        F.struct(F.col("dt_created").alias("check_time"), "report_no", "score", "dt_expired").alias("chk"),
        F.col("report_no").alias("k1"), F.col("score").alias("k2"))
    ev_orders = op.select("risk_user_id", F.col("order_time").alias("t"), F.lit(1).alias("kind"), "trade_no",
                          F.lit(None).cast(ev_checks.schema["chk"].dataType).alias("chk"),
                          F.lit(None).cast("string").alias("k1"), F.lit(None).cast("int").alias("k2"))
    ev = ev_checks.unionByName(ev_orders)
    # Same-time checks sort so that the preferred one (smallest report_no, then score, NULLs
    # last) comes last; orders at that time follow the checks, so "at or before" holds.
    order = [F.col("t").asc(), F.col("kind").asc(), F.col("k1").desc_nulls_first(), F.col("k2").desc_nulls_first()]
    ranked = carry_last_balanced(ev, "risk_user_id", order, "chk", "best").where(F.col("kind") == 1)
    chosen = _pick_best_check(ranked)
    out = o.join(chosen, "trade_no", "left")
    return out.select("trade_no", F.col("best.score").alias("score"), F.col("best.check_time").alias("check_time"),
                      F.when(F.col("best").isNull() | F.col("best.check_time").isNull(), None)
                      .otherwise(F.coalesce(F.col("best.dt_expired") < F.col("order_time"), F.lit(False))).alias("is_expired"))


def _pick_best_check(ranked: DataFrame) -> DataFrame:
    """Across an order's persons, the check with the greatest time, then smallest report_no and score."""
    w = Window.partitionBy("trade_no").orderBy(F.col("best.check_time").desc_nulls_last(),
                                               F.col("best.report_no").asc_nulls_last(), F.col("best.score").asc_nulls_last())
    return ranked.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select("trade_no", "best")


def overdue_by_bureau_band(src: Sources) -> DataFrame:
    """Share of bad orders per first-bureau score band known at order time."""
    flags = order_bad_flags(src)
    scores = bureau_score_at_order(src).select("trade_no", "score")
    j = flags.join(scores, "trade_no")
    band = (F.floor(F.col("score") / 100) * 100).cast("int")
    g = j.groupBy(band.alias("score_band")).agg(F.count(F.lit(1)).alias("n_orders"),
                                                F.count(F.when(F.col("is_bad"), 1)).alias("n_bad"))
    return g.withColumn("bad_rate", (F.col("n_bad") / F.col("n_orders")).cast("double"))


def credit_utilization_latest(src: Sources) -> DataFrame:
    """Each person's latest scorecard credit line and the used share of it."""
    sc = src.credit_checks.where((F.col("source") == "scorecard") & F.col("risk_user_id").isNotNull())
    w = Window.partitionBy("risk_user_id").orderBy(F.col("dt_created").desc_nulls_last(), F.col("report_no").asc_nulls_last())
    latest = sc.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    ev = F.col("evaluate_credit")
    return latest.select("risk_user_id", "dt_created", "evaluate_credit", "use_credit",
                         F.try_divide(F.col("use_credit"), F.when(ev != 0, ev)).cast("double").alias("utilization"))


def overdue_collection_queue(src: Sources) -> DataFrame:
    """Today's collection work list: unpaid overdue orders by worst overdue days, numbered globally."""
    cur = current_instalments(src).where((F.col("is_finished") == 0) & (F.col("overdue_days") > 0))
    od = cur.groupBy(F.col("main_trade_no").alias("trade_no")).agg(F.count(F.lit(1)).alias("n_overdue"),
                                                                  F.max("overdue_days").alias("max_overdue_days"))
    o = distinct_orders(src).select("trade_no", "user_id")
    phones = src.user_details.groupBy(F.col("id_user").alias("user_id")).agg(F.min("regphone").alias("regphone"))
    calls = (src.order_notes.where(F.col("kind") == "call").groupBy("trade_no")
             .agg(F.max("note_time").alias("last_call_time")))
    q = (od.join(o, "trade_no").join(phones, "user_id", "left").join(calls, "trade_no", "left")
         .select("trade_no", "n_overdue", "max_overdue_days", "regphone", "last_call_time"))
    return global_row_number(q, [F.col("max_overdue_days").desc(), F.col("trade_no").asc()], name="priority")


def account_risk_snapshot(src: Sources, as_of: dt.date = AS_OF) -> DataFrame:
    """One wide row per account: identity, credit, bureau, device, contact and repayment signals.

    Every signal is first reduced to one row per account (or per person, then mapped to the
    account), so the final joins are one-to-one on the account key and never fan out.
    """
    from ledgerlens.functions.identity import age_years, id_birth_date, id_gender

    accounts = (src.rental_orders.select("user_id").unionByName(src.identity_map.select("user_id"))
                .unionByName(src.user_details.select(F.col("id_user").alias("user_id")))
                .where(F.col("user_id").isNotNull()).distinct())
    pa = person_accounts(src)
    persons = pa.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_persons"))
    ud = src.user_details.where(F.col("id_user").isNotNull()).groupBy(F.col("id_user").alias("user_id")).agg(
        F.min("identi_card").alias("identi_card"), F.min("regphone").alias("regphone"))
    ident = ud.select("user_id", age_years(id_birth_date("identi_card"), as_of).alias("age"),
                      id_gender("identi_card").alias("gender"))
    shared_phone = shared_phone_accounts(src).select("phone", "n_accounts")
    phone_share = (ud.select("user_id", phone_norm("regphone").alias("phone")).join(shared_phone, "phone")
                   .groupBy("user_id").agg(F.max("n_accounts").alias("accounts_sharing_phone")))
    w_ac = Window.partitionBy("user_id").orderBy(F.col("dt_created").desc_nulls_last(), F.col("zm_grade").asc_nulls_last())
    credit = (src.account_credit.where(F.col("user_id").isNotNull()).withColumn("_rn", F.row_number().over(w_ac))
              .where("_rn = 1").select("user_id", "zm_grade", "zm_scope", "zm_risk"))
    bureau_person = (src.credit_checks.where((F.col("source") == "bureau_a") & F.col("risk_user_id").isNotNull())
                     .groupBy("risk_user_id").agg(F.max_by("score", "dt_created").alias("score"),
                                                  F.max("is_black").alias("is_black")))
    bureau = (pa.join(bureau_person, "risk_user_id").groupBy("user_id")
              .agg(F.min("score").alias("latest_bureau_score"), F.max("is_black").alias("bureau_blacklisted")))
    devices = (login_devices(src.logins).select("user_id", "device_kind", "device_id").distinct()
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_devices")))
    logins = src.logins.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_logins"), F.max("dt_created").alias("last_login"))
    contacts_person = (src.phone_contacts.where(F.col("risk_user_id").isNotNull())
                       .select("risk_user_id", phone_norm("contact_phone").alias("phone")).where(F.col("phone").isNotNull())
                       .distinct().groupBy("risk_user_id").agg(F.count(F.lit(1)).alias("n")))
    contacts = pa.join(contacts_person, "risk_user_id").groupBy("user_id").agg(F.max("n").alias("n_contact_phones"))
    o = distinct_orders(src).select("trade_no", "user_id")
    rep = current_instalments(src).groupBy(F.col("main_trade_no").alias("trade_no")).agg(
        F.max(F.when(F.col("is_finished") == 0, F.col("overdue_days")).otherwise(0)).alias("worst"))
    orders = (o.join(rep, "trade_no", "left").groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("n_orders"), F.count(F.when(F.col("worst") >= 30, 1)).alias("n_bad_orders"),
                   F.max("worst").alias("max_unpaid_overdue_days")))
    out = accounts
    for part in (persons, ident, phone_share, credit, bureau, devices, logins, contacts, orders):
        out = out.join(part, "user_id", "left")
    zero = ["n_persons", "n_devices", "n_logins", "n_orders", "n_bad_orders"]
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in zero else F.col(c)
                        for c in out.columns])
