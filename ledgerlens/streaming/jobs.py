"""The streaming jobs.

All of them read a table as a file stream and write through ``foreachBatch`` into a
``BatchTable`` (one folder per micro-batch, replaced on replay, merged later), so stopping and restarting from
the checkpoint neither loses nor repeats work.  Cross-batch de-duplication of login events is an
anti join against the stored events of the same days (the table is partitioned by login date,
so only those days are read); it needs no unbounded streaming state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.normalize import trimmed_text
from ledgerlens.plans.analytics import login_devices
from ledgerlens.plans.intake import latest_versions
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming.batch_table import BatchTable, run_stream, stream_table

LOGIN_EVENT_KEY = [f.name for f in SCHEMAS["logins"].fields if f.name != "etl_time"]
LOGIN_TABLE_SCHEMA = T.StructType(list(SCHEMAS["logins"].fields) + [T.StructField("login_date", T.DateType())])


def _login_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, LOGIN_TABLE_SCHEMA, partition_by=["login_date"])


def _null_safe_key_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def _new_login_events(batch: DataFrame, table: BatchTable, batch_id: int) -> DataFrame:
    """Events of this batch (earliest copy) that no earlier batch stored."""
    first = (batch.groupBy(*LOGIN_EVENT_KEY).agg(F.min("etl_time").alias("etl_time"))
             .withColumn("login_date", F.to_date("dt_created")))
    first = first.checkpoint(eager=True)
    dates = [r[0] for r in first.select("login_date").distinct().collect()]  # days touched by this batch
    stored = table.read(before=batch_id)
    stored = stored.where(F.col("login_date").isin(dates) if dates else F.lit(False)).select(*LOGIN_EVENT_KEY)
    return _null_safe_key_join(first, stored, LOGIN_EVENT_KEY, "left_anti")


def login_stream_ingest(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                        glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each login event once (earliest delivery) to the login table; returns the table."""
    table = _login_table(spark, table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(_new_login_events(batch, table, batch_id), batch_id)

    run_stream(stream_table(spark, source_dir, "logins", glob, max_files_per_trigger), handle, checkpoint,
               "login_stream_ingest")
    return read_login_table(spark, table_path)


def read_login_table(spark: SparkSession, table_path: str) -> DataFrame:
    cols = [f.name for f in SCHEMAS["logins"].fields]
    return _login_table(spark, table_path).read().select(*cols)


DEVICE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("device_kind", T.StringType()),
    T.StructField("device_id", T.StringType()), T.StructField("first_seen", T.TimestampNTZType()),
    T.StructField("n_logins", T.LongType())])


def new_device_logins(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                      glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Device sightings per account: first login time on each device and the login count."""
    table = BatchTable(spark, table_path, DEVICE_SCHEMA, _device_totals)

    def handle(batch: DataFrame, batch_id: int) -> None:
        d = login_devices(batch).groupBy("user_id", "device_kind", "device_id").agg(
            F.min("dt_created").alias("first_seen"), F.count(F.lit(1)).alias("n_logins"))
        table.write(d, batch_id)

    run_stream(stream_table(spark, source_dir, "logins", glob, max_files_per_trigger), handle, checkpoint,
               "new_device_logins")
    return read_device_sightings(spark, table_path)


def _device_totals(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("user_id", "device_kind", "device_id").agg(
        F.min("first_seen").alias("first_seen"), F.sum("n_logins").alias("n_logins"))


def read_device_sightings(spark: SparkSession, table_path: str) -> DataFrame:
    return _device_totals(BatchTable(spark, table_path, DEVICE_SCHEMA).read())


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("province", T.StringType()),
    T.StructField("n_logins", T.LongType())])
CLOCK_SCHEMA = T.StructType([T.StructField("etl_time", T.TimestampNTZType())])
LATENESS = "3 hours"  # an hour's window closes two hours after the hour ends


def on_time(events: DataFrame) -> DataFrame:
    """Events whose arrival is at most three hours after the start of their hour."""
    start = F.date_trunc("hour", F.col("dt_created"))
    return events.where(F.col("etl_time") <= start + F.expr(f"INTERVAL {LATENESS}"))


def login_hourly_province_counts(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                                 glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Counts of on-time, de-duplicated login events per hour and province.

    Logins arrive in the order of ``etl_time``.  The batch in which that time passes a window's close
    emits the window, once, to the table of closed windows; a replayed batch emits the same ones.
    Returns the closed windows and, as the stream is drained, those still open.
    """
    events = _login_table(spark, f"{table_path}/events")
    counts = BatchTable(spark, f"{table_path}/counts", HOURLY_SCHEMA, _hourly_totals)
    clock = BatchTable(spark, f"{table_path}/clock", CLOCK_SCHEMA, lambda times: times.agg(F.max("etl_time").alias("etl_time")))
    closed = BatchTable(spark, f"{table_path}/closed", HOURLY_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_login_events(batch, events, batch_id)
        fresh = fresh.checkpoint(eager=True)
        events.write(fresh, batch_id)
        counts.write(on_time(fresh).groupBy(F.date_trunc("hour", "dt_created").alias("window_start"),
                                            trimmed_text("province").alias("province"))
                     .agg(F.count(F.lit(1)).alias("n_logins")), batch_id)
        before = _latest_arrival(clock, before=batch_id)
        clock.write(batch.agg(F.max("etl_time").alias("etl_time")), batch_id)
        now = _latest_arrival(clock)
        closing = _is_closed(now) if before is None else _is_closed(now) & ~_is_closed(before)
        closed.write(_hourly_totals(counts.read().where(closing)), batch_id)

    run_stream(stream_table(spark, source_dir, "logins", glob, max_files_per_trigger), handle, checkpoint,
               "login_hourly_province_counts")
    return read_hourly_counts(spark, table_path)


def _latest_arrival(clock: BatchTable, before: int | None = None) -> dt.datetime | None:
    return clock.read(before).agg(F.max("etl_time")).first()[0]


def _is_closed(now: dt.datetime | None) -> Column:
    """Whether no event that still counts for a window can arrive after ``now``."""
    return F.col("window_start") + F.expr(f"INTERVAL {LATENESS}") < F.lit(now).cast("timestamp_ntz")


def _hourly_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "province").agg(F.sum("n_logins").alias("n_logins"))


def read_hourly_counts(spark: SparkSession, table_path: str, closed_only: bool = False) -> DataFrame:
    """The closed windows and, unless ``closed_only``, what the open ones have counted so far."""
    closed = BatchTable(spark, f"{table_path}/closed", HOURLY_SCHEMA).read().drop("batch_id")
    now = _latest_arrival(BatchTable(spark, f"{table_path}/clock", CLOCK_SCHEMA))
    if closed_only or now is None:
        return closed
    counts = BatchTable(spark, f"{table_path}/counts", HOURLY_SCHEMA).read()
    return closed.union(_hourly_totals(counts.where(~_is_closed(now))))


ORDER_SEEN_SCHEMA = T.StructType([
    T.StructField("risk_user_id", T.LongType()), T.StructField("trade_no", T.StringType()),
    T.StructField("dt_created", T.TimestampNTZType()), T.StructField("order_date", T.DateType())])
ALERT_SCHEMA = T.StructType([
    T.StructField("trade_no", T.StringType()), T.StructField("risk_user_id", T.LongType()),
    T.StructField("dt_created", T.TimestampNTZType()), T.StructField("n_orders_7d", T.LongType())])
VELOCITY_DAYS = 7
VELOCITY_MIN_ORDERS = 3


def order_velocity_alerts(spark: SparkSession, source_dir: str, identity_map: DataFrame, table_path: str,
                          checkpoint: str, glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts when a person's orders (across accounts) reach three within seven days.

    Each batch maps new orders to persons through the static bridge, reads only the affected
    persons' stored orders within seven days of the new ones, recounts the windows that the new
    orders can change, and upserts alerts by (order, person); counts only grow, so an alert is
    never withdrawn and a replayed batch rewrites the same rows.
    """
    seen = BatchTable(spark, f"{table_path}/orders", ORDER_SEEN_SCHEMA, partition_by=["order_date"])
    alerts = BatchTable(spark, f"{table_path}/alerts", ALERT_SCHEMA, _latest_alerts)
    bridge = identity_map.select("user_id", "risk_user_id").distinct()
    span = F.expr(f"INTERVAL {VELOCITY_DAYS} DAYS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = (batch.where(F.col("trade_no").isNotNull()).select("trade_no", "user_id", "dt_created").distinct()
               .join(bridge, "user_id").select("risk_user_id", "trade_no", "dt_created")).checkpoint(eager=True)
        span_rows = new.agg(F.min("dt_created"), F.max("dt_created")).first()  # one row: the batch's time span
        if span_rows[0] is None:
            alerts.write(spark.createDataFrame([], ALERT_SCHEMA), batch_id)
            seen.write(spark.createDataFrame([], ORDER_SEEN_SCHEMA), batch_id)
            return
        # Stored orders are partitioned by day; only days within the span of this batch's orders
        # (widened by the window length) can interact with them.
        first_day = (span_rows[0] - dt.timedelta(days=VELOCITY_DAYS + 1)).date()
        last_day = (span_rows[1] + dt.timedelta(days=VELOCITY_DAYS + 1)).date()
        old = (seen.read(before=batch_id)
               .where((F.col("order_date") >= F.lit(first_day)) & (F.col("order_date") <= F.lit(last_day)))
               .select("risk_user_id", "trade_no", "dt_created"))
        new = new.join(old, ["risk_user_id", "trade_no"], "left_anti").checkpoint(eager=True)
        bounds = new.groupBy("risk_user_id").agg(F.min("dt_created").alias("lo"), F.max("dt_created").alias("hi"))
        nearby = old.join(bounds, "risk_user_id").where(
            (F.col("dt_created") > F.col("lo") - span) & (F.col("dt_created") < F.col("hi") + span)).select(
            "risk_user_id", "trade_no", "dt_created")
        pool = nearby.unionByName(new).distinct()
        micros = F.unix_micros(F.col("dt_created").cast("timestamp"))
        w = Window.partitionBy("risk_user_id").orderBy(micros).rangeBetween(-VELOCITY_DAYS * 86_400_000_000 + 1, 0)
        counted = pool.withColumn("n_orders_7d", F.count(F.lit(1)).over(w))
        # Only orders at or after a new order (within the span) can have changed counts.
        changed = counted.join(bounds, "risk_user_id").where(
            (F.col("dt_created") >= F.col("lo")) & (F.col("dt_created") < F.col("hi") + span))
        alerts.write(changed.where(F.col("n_orders_7d") >= VELOCITY_MIN_ORDERS), batch_id)
        seen.write(new.withColumn("order_date", F.to_date("dt_created")), batch_id)

    run_stream(stream_table(spark, source_dir, "rental_orders", glob, max_files_per_trigger), handle, checkpoint,
               "order_velocity_alerts")
    return read_alerts(spark, table_path)


def _latest_alerts(alerts: DataFrame) -> DataFrame:
    w = Window.partitionBy("trade_no", "risk_user_id").orderBy(F.col("n_orders_7d").desc(), F.col("batch_id").desc())
    return alerts.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*[f.name for f in ALERT_SCHEMA.fields])


def read_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    return _latest_alerts(BatchTable(spark, f"{table_path}/alerts", ALERT_SCHEMA).read())


NOTE_SCHEMA = T.StructType(list(SCHEMAS["order_notes"].fields) + [T.StructField("n_notes", T.LongType())])


def _note_key():
    """Sort key of the preferred note: latest time, then kind, text, staff ascending, NULLs last.

    As a struct it orders lexicographically, so ``min_by`` over it picks the preferred note with
    an ordinary (map-side pre-aggregated) aggregate instead of a window per order.
    """
    t = F.col("note_time")
    return F.struct(t.isNull(), -F.unix_micros(t.cast("timestamp")),
                    F.col("kind").isNull(), F.col("kind"), F.col("note_text").isNull(), F.col("note_text"),
                    F.col("staff_name").isNull(), F.col("staff_name"))


def _best_note(df: DataFrame, count_col) -> DataFrame:
    note = F.struct("kind", "staff_name", "note_time", "note_text")
    g = df.groupBy("trade_no").agg(F.min_by(note, _note_key()).alias("best"), count_col.alias("n_notes"))
    return g.select("trade_no", "best.*", "n_notes")


def latest_note_per_order(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                          glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each order's latest staff note and the number of distinct notes seen, upserted per batch.

    Exact repeats are dropped by the stream's de-duplication state, so each distinct note is
    counted in exactly one batch; each batch stores its per-order best note and count.
    """
    table = BatchTable(spark, table_path, NOTE_SCHEMA, lambda notes: _best_note(notes, F.sum("n_notes")))
    notes = stream_table(spark, source_dir, "order_notes", glob, max_files_per_trigger).dropDuplicates()

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(_best_note(batch, F.count(F.lit(1))), batch_id)

    # The de-duplication state holds every distinct note; keep it in RocksDB on local disk, for this stream only.
    setting = "spark.sql.streaming.stateStore.providerClass"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        run_stream(notes, handle, checkpoint, "latest_note_per_order")
    finally:
        spark.conf.set(setting, usual)
    return read_latest_notes(spark, table_path)


def read_latest_notes(spark: SparkSession, table_path: str) -> DataFrame:
    t = BatchTable(spark, table_path, NOTE_SCHEMA).read()
    return _best_note(t, F.sum("n_notes")).select("trade_no", "kind", "staff_name", "note_time", "note_text",
                                                  F.col("n_notes").cast("bigint"))


def pay_plan_stream_merge(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                          glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Instalment versions applied as a stream: per id the version with the greatest dt_updated."""
    table = BatchTable(spark, table_path, SCHEMAS["pay_plan"], lambda rows: latest_versions(rows.drop("batch_id")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(latest_versions(batch), batch_id)

    run_stream(stream_table(spark, source_dir, "pay_plan", glob, max_files_per_trigger), handle, checkpoint,
               "pay_plan_stream_merge")
    return read_pay_plan_state(spark, table_path)


def read_pay_plan_state(spark: SparkSession, table_path: str) -> DataFrame:
    return latest_versions(BatchTable(spark, table_path, SCHEMAS["pay_plan"]).read().drop("batch_id"))


SIGHT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("device", T.StringType()), T.StructField("seen_at", T.TimestampNTZType()),
    T.StructField("devices", T.ArrayType(T.StringType()))])
ACCOUNT_ORDER_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("trade_no", T.StringType()),
    T.StructField("dt_created", T.TimestampNTZType())])
TAKEOVER_SCHEMA = T.StructType([
    *ACCOUNT_ORDER_SCHEMA.fields, T.StructField("login_time", T.TimestampNTZType()), T.StructField("n_logins", T.LongType())])
TAKEOVER_DAYS = 7


def _login_device_sets(logins: DataFrame) -> DataFrame:
    """(user_id, seen_at, devices) of every distinct login that has a device."""
    login = F.struct("user_id", "android_id", "imei", "idfa")
    return (login_devices(logins.withColumn("user_id", login)).groupBy("user_id", "dt_created")
            .agg(F.sort_array(F.collect_set(F.concat_ws(":", "device_kind", "device_id"))).alias("devices"))
            .select("user_id.user_id", F.col("dt_created").alias("seen_at"), "devices").distinct())


def _first_sights(sights: DataFrame) -> DataFrame:
    """For each account and device, the logins (all devices of each) at the time it was first seen."""
    at_once = sights.groupBy("user_id", "device", "seen_at").agg(F.collect_set("devices").alias("logins"))
    first = at_once.groupBy("user_id", "device").agg(F.min(F.struct("seen_at", "logins")).alias("first"))
    return first.select("user_id", "device", "first.seen_at", F.explode("first.logins").alias("devices"))


def _orders_after_new_phones(first: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders with a login on a phone new to the account within the days before them.

    A login is on a new phone when all its devices are first seen with it, and others were seen before.
    """
    new = (first.groupBy("user_id", "seen_at", "devices").agg(F.count(F.lit(1)).alias("n_first"))
           .where(F.col("n_first") == F.size("devices"))
           .join(first.groupBy("user_id").agg(F.min("seen_at").alias("since")), "user_id").where("seen_at > since")
           .select("user_id", "seen_at").distinct())
    return (orders.join(new, "user_id")
            .where(F.col("seen_at").between(F.col("dt_created") - F.expr(f"INTERVAL {TAKEOVER_DAYS} DAYS"), F.col("dt_created")))
            .groupBy("user_id", "trade_no", "dt_created")
            .agg(F.max("seen_at").alias("login_time"), F.count(F.lit(1)).alias("n_logins")))


def takeover_order_alerts(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, file_name: str = "{}.parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for orders placed within seven days of a login on a phone new to the account.

    Logins and orders arrive in one stream.  Of the logins only each device's first ones are kept, as a later
    one can never be on a new phone.  A batch finds the alerts of its accounts anew and replaces them, so a
    late login can add, change or withdraw an alert.  ``file_name`` is the pattern of a table's files.
    """
    sights = BatchTable(spark, f"{table_path}/sights", SIGHT_SCHEMA, _first_sights)
    orders = BatchTable(spark, f"{table_path}/orders", ACCOUNT_ORDER_SCHEMA, lambda rows: rows.drop("batch_id").distinct())
    alerts = BatchTable(spark, f"{table_path}/alerts", TAKEOVER_SCHEMA, _latest_of_account)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where("user_id IS NOT NULL").checkpoint()
        logins = _login_device_sets(batch.where("trade_no IS NULL"))
        sights.write(_first_sights(logins.withColumn("device", F.explode("devices"))), batch_id)
        orders.write(batch.where("trade_no IS NOT NULL").select(ACCOUNT_ORDER_SCHEMA.names).distinct(), batch_id)
        accounts = batch.select("user_id").distinct()
        known = lambda table: table.read().drop("batch_id").join(accounts, "user_id", "left_semi")
        found = _orders_after_new_phones(_first_sights(known(sights)), known(orders).distinct())
        # An account without alerts gets a row without an order, which withdraws earlier ones.
        alerts.write(accounts.join(found, "user_id", "left"), batch_id)

    read = lambda name: stream_table(spark, source_dir, name, file_name.format(name), max_files_per_trigger)
    events = read("logins").select("user_id", "dt_created", "android_id", "imei", "idfa").unionByName(
        read("rental_orders").where("trade_no IS NOT NULL").select(ACCOUNT_ORDER_SCHEMA.names), allowMissingColumns=True)
    run_stream(events, handle, checkpoint, "takeover_order_alerts")
    return read_takeover_alerts(spark, table_path)


def _latest_of_account(alerts: DataFrame) -> DataFrame:
    latest = F.max("batch_id").over(Window.partitionBy("user_id"))
    return alerts.withColumn("latest", latest).where("batch_id = latest").drop("latest")


def read_takeover_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    alerts = _latest_of_account(BatchTable(spark, f"{table_path}/alerts", TAKEOVER_SCHEMA).read())
    return alerts.where("trade_no IS NOT NULL").select("trade_no", "user_id", "dt_created", "login_time", "n_logins")
