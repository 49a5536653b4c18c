"""Streaming jobs: drained in several micro-batches, stopped and restarted, and with a batch
replayed after a simulated failure, each ends with the same table as its batch definition."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from ledgerlens.plans.reference_sql import reference_sql
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import batch_table
from ledgerlens.streaming import jobs as ST
from tests.helpers import assert_same, duck, duck_rows, spark_rows


def _land(src_dir: str, name: str, order_by: str, parts: int, dest: str, first: int | None = None):
    """Split a table into ``parts`` files in arrival order; copy the first ``first`` of them."""
    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order_by)
    step = -(-t.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    files = []
    for i in range(parts):
        files.append((os.path.join(dest, f"{name}-{i:03d}.parquet"), t.slice(i * step, step)))
    for path, chunk in files[: first if first is not None else parts]:
        pq.write_table(chunk, path)
    return files


def _finish(files):
    for path, chunk in files:
        if not os.path.exists(path):
            pq.write_table(chunk, path)


def _drop_last_commit(checkpoint: str):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


CASES = {
    "login_stream_ingest": ("logins", "etl_time", ST.login_stream_ingest),
    "new_device_logins": ("logins", "etl_time", ST.new_device_logins),
    "login_hourly_province_counts": ("logins", "etl_time", ST.login_hourly_province_counts),
    "latest_note_per_order": ("order_notes", "note_time", ST.latest_note_per_order),
    "pay_plan_stream_merge": ("pay_plan", "dt_updated", ST.pay_plan_stream_merge),
    "order_velocity_alerts": ("rental_orders", "dt_created", None),
}


@pytest.mark.parametrize("name", list(CASES))
def test_stream_restart_equals_batch(spark, odd_dir, tmp_dir, name, monkeypatch):
    monkeypatch.setattr(batch_table, "FAN", 2)  # the five batches are merged into folders of two levels
    table_name, order_col, fn = CASES[name]
    landing = os.path.join(tmp_dir, "landing")
    files = _land(odd_dir, table_name, order_col, 6, landing, first=3)
    table, ckpt = os.path.join(tmp_dir, "table"), os.path.join(tmp_dir, "ckpt")
    glob = f"{table_name}-*.parquet"
    if fn is None:
        bridge = read_table(spark, odd_dir, "identity_map")

        def fn(s, d, t, c, glob, max_files_per_trigger):
            return ST.order_velocity_alerts(s, d, bridge, t, c, glob, max_files_per_trigger)
    fn(spark, landing, table, ckpt, glob=glob, max_files_per_trigger=1)  # first run stops after 3 files
    _drop_last_commit(ckpt)  # the last batch's commit is lost: the restart replays it
    _finish(files)
    result = fn(spark, landing, table, ckpt, glob=glob, max_files_per_trigger=2)
    want = duck_rows(duck(odd_dir), reference_sql(name), result.columns)
    assert_same(spark_rows(result), want, name)


def test_takeover_alerts_follow_late_logins(spark, odd_dir, tmp_dir, monkeypatch):
    monkeypatch.setattr(batch_table, "FAN", 2)
    landing, table, ckpt = (os.path.join(tmp_dir, name) for name in ("landing", "table", "ckpt"))
    # Logins land in the order of their devices, so that many early ones come late.
    files = _land(odd_dir, "logins", "android_id", 4, landing, first=2) + _land(odd_dir, "rental_orders", "trade_no", 2, landing)
    run = lambda: ST.takeover_order_alerts(spark, landing, table, ckpt, "{}-*.parquet", max_files_per_trigger=1)
    early = set(spark_rows(run()))
    _drop_last_commit(ckpt)
    _finish(files)
    result = run()
    want = duck_rows(duck(odd_dir), reference_sql("takeover_order_alerts"), result.columns)
    assert_same(spark_rows(result), want, "takeover_order_alerts")
    assert want and early - set(want)  # some early alerts changed or were withdrawn


def test_each_window_is_emitted_once_when_it_closes(spark, odd_dir, tmp_dir):
    landing, table, ckpt = (os.path.join(tmp_dir, name) for name in ("landing", "table", "ckpt"))
    files, emitted = _land(odd_dir, "logins", "etl_time", 4, landing, first=2), {}
    for run in range(2):
        ST.login_hourly_province_counts(spark, landing, table, ckpt, glob="logins-*.parquet", max_files_per_trigger=1)
        now = max(pq.read_table(path)["etl_time"].to_pylist()[-1] for path, _ in files if os.path.exists(path))
        rows = ST.read_hourly_counts(spark, table, closed_only=True).collect()
        found = {(r.window_start, r.province): r.n_logins for r in rows}
        assert len(found) == len(rows) and emitted.items() <= found.items()
        final = duck_rows(duck(odd_dir), f"SELECT * FROM ({reference_sql('login_hourly_province_counts')}) "
                                         f"WHERE window_start + INTERVAL 3 HOUR < TIMESTAMP '{now}'")
        assert len(final) == len(found) > len(emitted)
        emitted = found
        if run == 0:
            _drop_last_commit(ckpt)
            _finish(files)


def test_merged_batches_keep_reads_small_and_replays_harmless(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(batch_table, "FAN", 3)
    totals = lambda rows: rows.groupBy("k").sum("n").toDF("k", "n")
    schema = spark.createDataFrame([], "k long, n long").schema
    table = batch_table.BatchTable(spark, os.path.join(tmp_dir, "table"), schema, totals)
    assert table.read().count() == 0
    for batch_id in [*range(10), 9, *range(10, 13), 12]:  # two batches are replayed
        table.write(spark.createDataFrame([(batch_id % 2, 1), (7, batch_id)], "k long, n long").coalesce(1), batch_id)
    assert table.folders() == [(2, 8), (1, 11), (0, 12)] and table.folders(before=12) == [(2, 8), (1, 11)]
    assert {r.k: r.n for r in totals(table.read()).collect()} == {0: 7, 1: 6, 7: sum(range(13))}
