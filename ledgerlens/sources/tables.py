"""Declared schemas of the twelve source tables and lazy readers for them.

Every table is read with its declared schema (no inference), so a drifted file fails loudly at
the scan instead of silently changing a join key type.  Reads are lazy: only the columns a plan
selects and the filters it applies reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "rental_orders": _schema(
        ("trade_no", T.StringType()), ("user_id", T.LongType()), ("dt_created", TS),
        ("channel_id", T.IntegerType()), ("order_type", T.IntegerType()), ("id_sku", T.LongType()),
        ("freeze_cash", MONEY), ("cash", MONEY), ("pre_installments_num", T.IntegerType()),
        ("pre_installments_total", MONEY), ("is_new_user_submmit", T.IntegerType()),
        ("approve_status", T.StringType()), ("status", T.IntegerType())),
    "identity_map": _schema(("user_id", T.LongType()), ("risk_user_id", T.LongType())),
    "user_details": _schema(
        ("id_user", T.LongType()), ("name", T.StringType()), ("regphone", T.StringType()),
        ("sendphone", T.StringType()), ("identi_card", T.StringType())),
    "skus": _schema(("sku_id", T.LongType()), ("sku_name", T.StringType()), ("phone_type", T.StringType())),
    "delivery_addresses": _schema(("trade_no", T.StringType()), ("address", T.StringType())),
    "pay_plan": _schema(
        ("id", T.LongType()), ("main_trade_no", T.StringType()), ("installment", T.IntegerType()),
        ("debit_date", T.DateType()), ("finished_time", TS), ("overdue_days", T.IntegerType()),
        ("is_finished", T.IntegerType()), ("is_delete", T.IntegerType()), ("dt_updated", TS)),
    "order_notes": _schema(
        ("trade_no", T.StringType()), ("kind", T.StringType()), ("staff_name", T.StringType()),
        ("note_time", TS), ("note_text", T.StringType())),
    "account_credit": _schema(
        ("user_id", T.LongType()), ("dt_created", TS), ("user_name", T.StringType()),
        ("zm_scope", T.StringType()), ("zm_grade", T.StringType()), ("zm_face", T.IntegerType()),
        ("zm_risk", T.IntegerType())),
    "credit_checks": _schema(
        ("risk_user_id", T.LongType()), ("source", T.StringType()), ("report_no", T.StringType()),
        ("dt_created", TS), ("dt_expired", TS), ("score", T.IntegerType()),
        ("score_card_id", T.IntegerType()), ("evaluate_credit", MONEY), ("use_credit", MONEY),
        ("risk_rank", T.StringType()), ("probability", T.DecimalType(9, 4)),
        ("consumer", T.IntegerType()), ("device", T.IntegerType()), ("social", T.IntegerType()),
        ("is_black", T.IntegerType()), ("is_alert", T.IntegerType())),
    "risk_profiles": _schema(("uid", T.LongType()), ("dt_created", TS), ("content", T.StringType())),
    "phone_contacts": _schema(
        ("risk_user_id", T.LongType()), ("source", T.StringType()), ("contact_name", T.StringType()),
        ("contact_phone", T.StringType()), ("dt_recorded", TS)),
    "logins": _schema(
        ("user_id", T.LongType()), ("dt_created", TS), ("model_type", T.StringType()),
        ("android_id", T.StringType()), ("imei", T.StringType()), ("idfa", T.StringType()),
        ("ip", T.StringType()), ("country", T.StringType()), ("province", T.StringType()),
        ("city", T.StringType()), ("isp", T.StringType()), ("type", T.StringType()),
        ("etl_time", TS)),
}

# Tables that live in the operational store rather than the warehouse.
OPERATIONAL = ("pay_plan", "order_notes")


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as ``<base_dir>/<name>.parquet`` (a file or a folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_catalog_table(spark: SparkSession, qualified_name: str, name: str) -> DataFrame:
    """Scan a warehouse table registered in the catalog (``db.table``), keeping the declared columns.

    Mixed-case names are accepted as the catalog resolves them; the declared columns are selected
    and cast so that every downstream plan sees the same types whatever the store holds.
    """
    df = spark.table(qualified_name)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


@dataclass
class Sources:
    """The twelve source DataFrames, read lazily on first use."""

    spark: SparkSession
    base_dir: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._cache:
            if self.base_dir is None:
                raise KeyError(f"no source given for table {name!r}")
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)


def load_sources(spark: SparkSession, base_dir: str | None = None, **tables: DataFrame) -> Sources:
    """Sources read from ``base_dir`` with any explicitly given DataFrames taking precedence."""
    return Sources(spark, base_dir, dict(tables))
