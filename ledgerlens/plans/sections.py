"""The fourteen dossier sections, each a DataFrame keyed by ``request_trade_no``.

Identity linking runs once: ``subjects`` maps every requested order to its ordering account and
the person (or persons) behind it, and every section starts from it.  Outer joins are kept
exactly: repeated source rows multiply, an empty match gives one placeholder row, and nothing is
de-duplicated.  Each section numbers its rows per request in a fixed, fully specified order.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import decode_channel, decode_new_user, decode_order_type, decode_trade_status
from ledgerlens.functions.identity import age_years, id_birth_date, id_gender
from ledgerlens.functions.money import freeze_rate
from ledgerlens.functions.profile_json import FIELD_NAMES, with_profile_fields
from ledgerlens.operators.joins import (BROADCAST_LEFT_ROWS, hot_key_values, hot_table, left_join_balanced,
                                       left_join_prefiltered, left_join_small_left, literal_keys)
from ledgerlens.operators.ordering import asc, desc, first_rows, number_hot_groups, number_rows, order_spec
from ledgerlens.operators.requests import as_requests, filter_requested
from ledgerlens.sources.tables import Sources

AS_OF = dt.date(2019, 8, 14)
REQ = "request_trade_no"


def requests_for(src: Sources, requests=None) -> DataFrame:
    return as_requests(src.spark, requests, src.rental_orders)


def subjects(src: Sources, requests=None) -> DataFrame:
    """(request_trade_no, user_id, risk_user_id): each requested order's account and persons.

    One row per pair of an order row and an identity-bridge row of its account; an unmapped
    account keeps one row with a NULL person.  Orders absent from the book give no rows.
    """
    req = requests_for(src, requests)
    orders = filter_requested(src.rental_orders.select("trade_no", "user_id"), req, "trade_no")
    bridge = src.identity_map.select(F.col("user_id").alias("_im_user"), "risk_user_id")
    s = orders.join(bridge, F.col("user_id") == F.col("_im_user"), "left")
    return s.select(F.col("trade_no").alias(REQ), "user_id", "risk_user_id")


def is_small(subj: DataFrame, limit: int = BROADCAST_LEFT_ROWS) -> bool:
    """Whether the subjects table has at most ``limit`` rows (checked with a bounded count)."""
    return subj.limit(limit + 1).count() <= limit


def _finish(df: DataFrame, columns: list[str], first=()) -> DataFrame:
    """Number rows per request; rows flagged ``_hot_req`` are numbered with a distributed sort.

    The flag is a literal on each branch of a union, so each filter below keeps one branch and
    Spark prunes the other: no input is computed twice.
    """
    order = order_spec(list(first), columns)
    if "_hot_req" not in df.columns:
        return number_rows(df, [REQ], order).select(REQ, "row_no", *columns)
    cold = number_rows(df.where(~F.col("_hot_req")).select(REQ, *columns), [REQ], order)
    warm = number_hot_groups(df.where(F.col("_hot_req")).select(REQ, *columns), [REQ], order)
    return cold.unionByName(warm).select(REQ, "row_no", *columns)


def split_hot(rows: DataFrame, key: str, source: DataFrame, source_key: str) -> DataFrame:
    """``rows`` flagged ``_hot_req`` where ``key`` is one of ``source``'s hot keys.

    The hot keys come from a partial count of the source table's key column; with none, the
    rows pass through unchanged and the plan is the plain one.
    """
    hot = hot_key_values(source, source_key)
    if not hot:
        return rows
    flag = F.col(key).isin(hot)
    return rows.where(~flag).withColumn("_hot_req", F.lit(False)).unionByName(
        rows.where(flag).withColumn("_hot_req", F.lit(True)))



ORDER_PROFILE_COLUMNS = [
    "trade_no", "user_id", "risk_user_id", "dt_created", "approve_status", "name", "regphone",
    "sendphone", "identi_card", "age", "gender", "is_new_user", "channel_name", "order_type",
    "sku_name", "phone_type", "freeze_cash", "cash", "freeze_rate", "pre_installments_num",
    "pre_installments_total", "send_address"]


def order_profile(src: Sources, requests=None, as_of: dt.date = AS_OF, small: bool = False) -> DataFrame:
    """Section 1: the order with its customer, product, approval and address."""
    req = requests_for(src, requests)
    o = filter_requested(src.rental_orders, req, "trade_no", small)
    im = src.identity_map.select(F.col("user_id").alias("_im_user"), "risk_user_id")
    sk = src.skus.select("sku_id", "sku_name", "phone_type")
    ud = src.user_details.select("id_user", "name", "regphone", "sendphone", "identi_card")
    da = src.delivery_addresses.select(F.col("trade_no").alias("_da_trade"), "address")
    def join(a, b, ka, kb, keys=None):
        if small:
            return left_join_prefiltered(a, b, ka, kb, keys)
        return a.join(b, F.col(ka) == F.col(kb), "left")

    j = join(o, im, "user_id", "_im_user", _keys(small, "user_id"))
    j = join(j, sk, "id_sku", "sku_id")
    j = join(j, ud, "user_id", "id_user", _keys(small, "user_id"))
    j = join(j, da, "trade_no", "_da_trade", _keys(small, "trade_no"))
    birth = id_birth_date(F.col("identi_card"))
    out = j.select(
        F.col("trade_no").alias(REQ), "trade_no", "user_id", "risk_user_id", "dt_created", "approve_status",
        "name", "regphone", "sendphone", "identi_card",
        age_years(birth, as_of).alias("age"), id_gender("identi_card").alias("gender"),
        decode_new_user("is_new_user_submmit").alias("is_new_user"),
        decode_channel("channel_id").alias("channel_name"), decode_order_type("order_type").alias("order_type"),
        "sku_name", "phone_type", "freeze_cash", "cash", freeze_rate().alias("freeze_rate"),
        "pre_installments_num", "pre_installments_total", F.col("address").alias("send_address"))
    return _finish(out, ORDER_PROFILE_COLUMNS)


REPAYMENT_COLUMNS = ["installment", "debit_date", "finished_time", "overdue_days", "is_finished", "is_delete"]


def repayment_schedule(src: Sources, requests=None, small: bool = False) -> DataFrame:
    """Section 3: every instalment row of the order as stored (versions, repeats, deletions kept)."""
    req = requests_for(src, requests)
    pp = filter_requested(src.pay_plan, req, "main_trade_no", small).select(F.col("main_trade_no").alias(REQ),
                                                                            *REPAYMENT_COLUMNS)
    return _finish(pp if small else split_hot(pp, REQ, src.pay_plan, "main_trade_no"), REPAYMENT_COLUMNS)


CALL_COLUMNS = ["call_employee_name", "call_time", "call_result"]
APPROVAL_COLUMNS = ["approver_name", "remark", "create_time"]


def collection_calls(src: Sources, requests=None, small: bool = False) -> DataFrame:
    """Section 4: collection calls made about the order."""
    req = requests_for(src, requests)
    n = filter_requested(src.order_notes.where(F.col("kind") == "call"), req, "trade_no", small)
    out = n.select(F.col("trade_no").alias(REQ), F.col("staff_name").alias("call_employee_name"),
                   F.col("note_time").alias("call_time"), F.col("note_text").alias("call_result"))
    return _finish(out if small else split_hot(out, REQ, src.order_notes, "trade_no"), CALL_COLUMNS)


def approval_history(src: Sources, requests=None, small: bool = False) -> DataFrame:
    """Section 5: approver remarks on the order."""
    req = requests_for(src, requests)
    n = filter_requested(src.order_notes.where(F.col("kind") == "approval"), req, "trade_no", small)
    out = n.select(F.col("trade_no").alias(REQ), F.col("staff_name").alias("approver_name"),
                   F.col("note_text").alias("remark"), F.col("note_time").alias("create_time"))
    return _finish(out if small else split_hot(out, REQ, src.order_notes, "trade_no"), APPROVAL_COLUMNS)


def _person_orders(src: Sources, persons: list | None = None) -> DataFrame:
    """Every order row with the person(s) of its account (only of ``persons`` when given)."""
    o = src.rental_orders.select("trade_no", "user_id", "dt_created", "channel_id", "order_type", "id_sku",
                                 "freeze_cash", "cash", "approve_status", "status")
    im = src.identity_map.select(F.col("user_id").alias("_im_user"), F.col("risk_user_id").alias("h_person"))
    if persons is not None:
        im = im.where(F.col("h_person").isin(persons))
        accounts = literal_keys(im, "_im_user")
        if accounts is not None:
            o = o.where(F.col("user_id").isin(accounts))
    bb = o.join(im, o.user_id == im._im_user, "inner")
    return bb.select("h_person", "trade_no", "dt_created", "channel_id", "order_type", "id_sku",
                     "freeze_cash", "cash", "approve_status", "status")


@dataclass
class History:
    """Every order of the persons behind the requested orders, with product and address.

    ``rows`` has one row per order row, person and address, keyed by ``h_person``.  ``hot`` are the
    persons with very many orders.
    """

    rows: DataFrame
    hot: list


def person_history(src: Sources, subj: DataFrame, small: bool = False) -> History:
    """The orders of each person; of a checked-small subject set (``small``) only its persons' orders."""
    persons = _keys(small, "risk_user_id")
    if small and persons is None:
        persons = literal_keys(subj, "risk_user_id")
    orders = _person_orders(src, persons)
    hot = [] if small else hot_key_values(orders, "h_person")
    sk = src.skus.select(F.col("sku_id").alias("_sku"), "phone_type")
    da = src.delivery_addresses.select(F.col("trade_no").alias("_da_trade"), "address")
    rows = orders.join(sk, orders.id_sku == sk._sku, "left").join(da, orders.trade_no == da._da_trade, "left")
    return History(rows.select("h_person", "dt_created", "channel_id", "order_type", "phone_type", "freeze_cash", "cash",
                               "status", "approve_status", "address"), hot)


APPLICATION_COLUMNS = ["dt_created", "channel_name", "order_type", "phone_type", "freeze_cash", "cash",
                       "trade_status", "approve_status"]
ADDRESS_COLUMNS = ["dt_created", "trade_status", "approve_status", "address"]


def _copy_to_orders(subj: DataFrame, rows: DataFrame, columns: list[str], hot: list, small: bool,
                    absent: dict[str, Column]) -> DataFrame:
    """Each request's history from the ``rows`` of its persons (``h_person`` and ``columns``), oldest day first.

    Requests without a match keep one row, null but for the columns in ``absent``.
    """
    s = subj.select(REQ, F.col("risk_user_id").alias("s_person"))
    return attach_numbered(s, rows, "s_person", "h_person", columns, order_spec([asc(F.to_date("dt_created"))], columns),
                           small, keys=_keys(small, "risk_user_id"), hot=hot, absent=absent)


def application_history(src: Sources, requests=None, subj: DataFrame | None = None,
                        history: History | None = None, small: bool = False) -> DataFrame:
    """Section 6: all orders of the person across their accounts, oldest day first."""
    subj = subjects(src, requests) if subj is None else subj
    h = person_history(src, subj, small) if history is None else history
    rows = h.rows.select("h_person", "dt_created", decode_channel("channel_id").alias("channel_name"),
                         decode_order_type("order_type").alias("order_type"), "phone_type", "freeze_cash", "cash",
                         decode_trade_status("status").alias("trade_status"), "approve_status")
    none = {"channel_name": decode_channel(F.lit(None)), "order_type": decode_order_type(F.lit(None))}
    return _copy_to_orders(subj, rows, APPLICATION_COLUMNS, h.hot, small, none)


def address_history(src: Sources, requests=None, subj: DataFrame | None = None,
                    history: History | None = None, small: bool = False) -> DataFrame:
    """Section 7: the same rows as section 6 with the delivery address, oldest day first."""
    subj = subjects(src, requests) if subj is None else subj
    h = person_history(src, subj, small) if history is None else history
    rows = h.rows.select("h_person", "dt_created", decode_trade_status("status").alias("trade_status"), "approve_status", "address")
    return _copy_to_orders(subj, rows, ADDRESS_COLUMNS, h.hot, small, {})


def _keys(small, column: str):
    """Literal key values known for a local subject set (``small`` is then a dict of key lists)."""
    return small.get(column) if isinstance(small, dict) else None


def attach_numbered(s: DataFrame, r: DataFrame, s_key: str, r_key: str, columns: list[str], order_by, small=False,
                    name: str = "row_no", keys: list | None = None, hot: list | None = None,
                    absent: dict[str, Column] | None = None) -> DataFrame:
    """``s LEFT JOIN r`` on a key: each request's ``columns`` of ``r``, numbered per request.

    A key's rows are sorted and numbered once, and copied to all of its requests, so what is
    shuffled grows with ``r`` and not with the result.  Only requests with several subject rows,
    such as an account of two persons, are numbered on their own.  Requests without a match keep
    one row, null but for the columns in ``absent``.

    Hot keys of ``r`` (found by a partial count of its keys, unless given) are numbered with a
    distributed sort and take a salted join, which spreads their rows over many tasks.  A
    checked-small subject set (``small``) takes the broadcast join and a window per request.
    """
    absent = absent or {}
    filled = [F.when(F.col(r_key).isNull(), absent[c]).otherwise(F.col(c)).alias(c) if c in absent else F.col(c)
              for c in columns]
    if small:
        joined = left_join_small_left(s, r, s_key, r_key, keys)
        return number_rows(joined.select(REQ, *filled), [REQ], order_by, name).select(REQ, name, *columns)
    r = r.select(r_key, *columns).where(F.col(r_key).isNotNull())
    hot = hot_key_values(r, r_key) if hot is None else hot

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        if not hot:
            return left.join(right, F.col(s_key) == F.col(r_key), "left")
        return left_join_balanced(left, right, s_key, r_key, hot=hot_table(s.sparkSession, hot))

    s = s.withColumn("_subjects", F.count(F.lit(1)).over(Window.partitionBy(REQ)))
    hot_groups = s.sparkSession.createDataFrame([(k,) for k in hot], f"{r_key} long") if hot else None
    numbered = number_rows(r, [r_key], order_by, name, hot_groups)
    single = join(s.where("_subjects = 1"), numbered).select(REQ, F.coalesce(name, F.lit(1)).alias(name), *filled)
    several = join(s.where("_subjects > 1"), r).select(REQ, s_key, *filled)
    if hot:
        hot_requests = s.where(F.col(s_key).isin(hot)).select(REQ).distinct()
        crowded = number_hot_groups(several.join(hot_requests, REQ, "left_semi").select(REQ, *columns), [REQ], order_by, name)
        several = number_rows(several.join(hot_requests, REQ, "left_anti").select(REQ, *columns), [REQ], order_by, name).unionByName(crowded)
    else:
        several = number_rows(several.select(REQ, *columns), [REQ], order_by, name)
    return single.unionByName(several).select(REQ, name, *columns)


def _attach_finish(subj: DataFrame, right: DataFrame, subject_key: str, right_key: str, columns: list[str],
                   first=(), small: bool = False, first_only: bool = False) -> DataFrame:
    """The section's rows; with ``first_only`` at least each request's first row.

    A request's first row is the first row of one of its persons or accounts, so only those need to
    be joined, and no key is hot.
    """
    s = subj.select(REQ, F.col(subject_key).alias("_s_key"))
    r = right.withColumnRenamed(right_key, "_r_key")
    order = order_spec(list(first), columns)
    if first_only:
        r = first_rows(r.where("_r_key IS NOT NULL"), ["_r_key"], order)
    return attach_numbered(s, r, "_s_key", "_r_key", columns, order, small,
                           keys=_keys(small, subject_key), hot=[] if first_only else None)


CREDIT_EVAL_COLUMNS = ["dt_evaluate", "score_card_id", "report_no", "evaluate_score", "evaluate_credit", "use_credit"]


def credit_evaluation_history(src: Sources, requests=None, subj: DataFrame | None = None, small: bool = False) -> DataFrame:
    """Section 8: the person's internal scorecard runs."""
    subj = subjects(src, requests) if subj is None else subj
    cc = src.credit_checks.where(F.col("source") == "scorecard").select(
        "risk_user_id", F.col("dt_created").alias("dt_evaluate"), "score_card_id", "report_no",
        F.col("score").alias("evaluate_score"), "evaluate_credit", "use_credit")
    return _attach_finish(subj, cc, "risk_user_id", "risk_user_id", CREDIT_EVAL_COLUMNS, small=small)


ACCOUNT_CREDIT_COLUMNS = ["dt_created", "user_name", "zm_scope", "zm_grade", "zm_face", "zm_risk"]


def account_credit_profile(src: Sources, requests=None, subj: DataFrame | None = None, small: bool = False,
                           first_only: bool = False) -> DataFrame:
    """Section 9: credit-partner snapshots of the ordering account only, newest first."""
    subj = subjects(src, requests) if subj is None else subj
    ac = src.account_credit.select("user_id", *ACCOUNT_CREDIT_COLUMNS)
    return _attach_finish(subj, ac, "user_id", "user_id", ACCOUNT_CREDIT_COLUMNS, [desc("dt_created")], small, first_only)


BUREAU_A_COLUMNS = ["dt_created", "dt_expired", "score", "risk_rank", "probability", "consumer", "device",
                    "social", "is_black", "is_alert"]
BUREAU_B_COLUMNS = ["dt_created", "dt_expired", "score"]


def bureau_a_scores(src: Sources, requests=None, subj: DataFrame | None = None, small: bool = False) -> DataFrame:
    """Section 10: first bureau's scores, sub-scores and alerts, expired ones included."""
    subj = subjects(src, requests) if subj is None else subj
    cc = src.credit_checks.where(F.col("source") == "bureau_a").select("risk_user_id", *BUREAU_A_COLUMNS)
    return _attach_finish(subj, cc, "risk_user_id", "risk_user_id", BUREAU_A_COLUMNS, small=small)


def bureau_b_scores(src: Sources, requests=None, subj: DataFrame | None = None, small: bool = False) -> DataFrame:
    """Section 11: second bureau's scores, expired ones included."""
    subj = subjects(src, requests) if subj is None else subj
    cc = src.credit_checks.where(F.col("source") == "bureau_b").select("risk_user_id", *BUREAU_B_COLUMNS)
    return _attach_finish(subj, cc, "risk_user_id", "risk_user_id", BUREAU_B_COLUMNS, small=small)


RISK_PROFILE_COLUMNS = ["dt_created", *FIELD_NAMES]


def risk_profile(src: Sources, requests=None, subj: DataFrame | None = None, small: bool = False,
                 first_only: bool = False) -> DataFrame:
    """Section 12: the person's JSON risk profiles as 55 text fields, newest first.

    With ``first_only``, only each person's newest profile is parsed, which holds each request's first row.

    Each stored profile is parsed once, before the join: for a large request set the profiles
    are hash-partitioned by person first, so the parse runs in parallel and the join on the
    person key reuses that partitioning instead of shuffling again.
    """
    subj = subjects(src, requests) if subj is None else subj
    rp = src.risk_profiles.select("uid", "dt_created", "content")
    keys = _keys(small, "risk_user_id")
    if keys is not None:
        rp = rp.where(F.col("uid").isin(keys))
    elif small:
        persons = subj.select(F.col("risk_user_id").alias("_person")).distinct()
        rp = rp.join(F.broadcast(persons), F.col("uid") == F.col("_person"), "left_semi")
    elif not first_only:
        rp = rp.repartition("uid")
    if first_only:
        rp = first_rows(rp.where("uid IS NOT NULL"), ["uid"], [desc("dt_created"), asc("content")])
    flat = with_profile_fields(rp, "content", ["uid", "dt_created", "content"])
    s = subj.select(REQ, F.col("risk_user_id").alias("_s_key"))
    numbered = attach_numbered(s, flat, "_s_key", "uid", [*RISK_PROFILE_COLUMNS, "content"],
                               [desc("dt_created"), asc("content")], small,
                               keys=keys, hot=[] if first_only else None)
    return numbered.select(REQ, "row_no", *RISK_PROFILE_COLUMNS)


ADDRESS_BOOK_COLUMNS = ["name", "phone", "dt_updated"]


def address_book_entries(src: Sources, requests=None, subj: DataFrame | None = None, small: bool = False) -> DataFrame:
    """Section 13: the person's uploaded phone book, numbered by update time (``id``)."""
    subj = subjects(src, requests) if subj is None else subj
    pc = src.phone_contacts.where(F.col("source") == "book").select(
        "risk_user_id", F.col("contact_name").alias("name"), F.col("contact_phone").alias("phone"),
        F.col("dt_recorded").alias("dt_updated"))
    s = subj.select(REQ, F.col("risk_user_id").alias("_s_key"))
    r = pc.withColumnRenamed("risk_user_id", "_r_key")
    return attach_numbered(s, r, "_s_key", "_r_key", ADDRESS_BOOK_COLUMNS, [asc("dt_updated"), asc("name"), asc("phone")], small,
                           name="id", keys=_keys(small, "risk_user_id"))


DECLARED_COLUMNS = ["dt_created", "user_id", "contact_name", "contact_phone"]


def declared_contacts(src: Sources, requests=None, subj: DataFrame | None = None, small: bool = False,
                      first_only: bool = False) -> DataFrame:
    """Section 2: contacts the person declared, newest first (``user_id`` is the person key)."""
    subj = subjects(src, requests) if subj is None else subj
    pc = src.phone_contacts.where(F.col("source") == "declared").select(
        F.col("risk_user_id").alias("c_person"), F.col("dt_recorded").alias("dt_created"),
        F.col("risk_user_id").alias("user_id"), "contact_name", "contact_phone")
    return _attach_finish(subj, pc, "risk_user_id", "c_person", DECLARED_COLUMNS, [desc("dt_created")], small, first_only)


LOGIN_COLUMNS = ["dt_created", "model_type", "android_id", "imei", "idfa", "ip", "country", "province", "city",
                 "isp", "type"]


def login_history(src: Sources, requests=None, subj: DataFrame | None = None, small: bool = False) -> DataFrame:
    """Section 14: the ordering account's logins, newest first; the whole history is returned."""
    subj = subjects(src, requests) if subj is None else subj
    lg = src.logins.select("user_id", *LOGIN_COLUMNS)
    return _attach_finish(subj, lg, "user_id", "user_id", LOGIN_COLUMNS, [desc("dt_created")], small)
