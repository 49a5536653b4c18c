"""Removal of customers who have been inactive for a year from all source tables, as data protection demands."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.facts import current_instalments
from ledgerlens.sources.tables import SCHEMAS, Sources, table_path

ACTIVE_SINCE = dt.datetime(2018, 8, 14)
# The columns by which each table names accounts, persons and orders.
ACCOUNT_COLUMNS = {"rental_orders": "user_id", "identity_map": "user_id", "user_details": "id_user", "account_credit": "user_id",
                   "logins": "user_id"}
PERSON_COLUMNS = {"identity_map": "risk_user_id", "credit_checks": "risk_user_id", "risk_profiles": "uid", "phone_contacts": "risk_user_id"}
ORDER_COLUMNS = {"delivery_addresses": "trade_no", "pay_plan": "main_trade_no", "order_notes": "trade_no"}


def _distinct(frames: list[DataFrame]) -> DataFrame:
    """The different values of one-column frames, each made distinct before they are brought together."""
    return reduce(DataFrame.union, [frame.distinct() for frame in frames]).where(F.col(frames[0].columns[0]).isNotNull()).distinct()


def _named(src: Sources, columns: dict[str, str], name: str) -> DataFrame:
    return _distinct([src[table].select(F.col(column).alias(name)) for table, column in columns.items()])


def expired_customers(src: Sources, active_since: dt.datetime = ACTIVE_SINCE) -> tuple[DataFrame, DataFrame]:
    """The accounts and the persons to remove.

    An account is active with an order or login since ``active_since`` or an unpaid instalment; a person
    with a credit check or risk profile since then, or an active account.  Accounts of active persons stay.
    """
    recent = lambda table: src[table].where(F.col("dt_created") >= F.lit(active_since))
    unpaid = current_instalments(src).where("is_finished = 0").select(F.col("main_trade_no").alias("trade_no")).distinct()
    accounts = _distinct([recent("rental_orders").select("user_id"), recent("logins").select("user_id"),
                          src.rental_orders.join(unpaid, "trade_no", "left_semi").select("user_id")])
    persons = _distinct([recent("credit_checks").select("risk_user_id"), recent("risk_profiles").select("uid"),
                         src.identity_map.join(accounts, "user_id", "left_semi").select("risk_user_id")]).checkpoint()
    staying = _distinct([accounts, src.identity_map.join(persons, "risk_user_id", "left_semi").select("user_id")])
    return (_named(src, ACCOUNT_COLUMNS, "account").join(staying, F.col("account") == F.col("user_id"), "left_anti").checkpoint(),
            _named(src, PERSON_COLUMNS, "person").join(persons, F.col("person") == F.col("risk_user_id"), "left_anti").checkpoint())


def remove_expired_customers(src: Sources, out_dir: str, active_since: dt.datetime = ACTIVE_SINCE) -> DataFrame:
    """Write what remains of each table to a new folder, and count the rows that stay and go.

    A row goes with any account or person that it names, and with the account of its order.  Rows of
    orders that the order book lacks stay.  The source tables are left as they are.
    """
    accounts, persons = expired_customers(src, active_since)
    orders = (src.rental_orders.join(accounts, F.col("user_id") == F.col("account"), "left_semi")
              .select(F.col("trade_no").alias("order")).distinct())
    counts = []
    for name in SCHEMAS:
        kept = src[name]
        for columns, gone in ((ACCOUNT_COLUMNS, accounts), (PERSON_COLUMNS, persons), (ORDER_COLUMNS, orders)):
            if name in columns:
                # The removed keys are few beside the table, so they are hashed and the table is never sorted.
                kept = kept.join(gone.hint("shuffle_hash"), F.col(columns[name]) == F.col(gone.columns[0]), "left_anti")
        kept.write.mode("error").parquet(table_path(out_dir, name))
        stored = src.spark.read.schema(SCHEMAS[name]).parquet(table_path(out_dir, name))
        counts.append(src[name].select(F.lit(1).alias("had"), F.lit(0).alias("kept"))
                      .union(stored.select(F.lit(0), F.lit(1)))
                      .agg(F.coalesce(F.sum("had"), F.lit(0)).alias("had"), F.coalesce(F.sum("kept"), F.lit(0)).alias("n_kept"))
                      .select(F.lit(name).alias("table_name"), "n_kept", (F.col("had") - F.col("n_kept")).alias("n_removed")))
    return reduce(DataFrame.union, counts)
