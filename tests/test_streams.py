"""Streaming jobs fed file by file: the result equals the batch report over the whole table,
whatever the order in which files land, and a restart resumes without loss or double rows."""

import os
import random
from datetime import datetime
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from dtslens.plans import reports
from pyspark.sql import functions as F

from dtslens.streaming import inventory
from dtslens.streaming.deliveries import LATE_DELIVERIES_SQL, all_batches, delivery_counts, run_late_deliveries
from dtslens.streaming.inventory import apply_batch, beats_recorded, current_inventory, run_incremental_inventory
from handmade import landing, package, sql


def _land(folder, chunks):
    """Write each chunk as its own part file of package_files.parquet, oldest first."""
    table_dir = os.path.join(folder, "package_files.parquet")
    os.makedirs(table_dir, exist_ok=True)
    start = 1_700_000_000 + len(os.listdir(table_dir)) * 10
    for i, chunk in enumerate(chunks):
        n = len(os.listdir(table_dir))
        path = os.path.join(table_dir, f"part-{n:05d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (start + i * 10, start + i * 10))


def _chunks(odd, n, order):
    t = pq.read_table(os.path.join(odd, "package_files.parquet"))
    if order == "landed":
        t = t.sort_by("landed_at")
    else:
        idx = list(range(t.num_rows))
        random.Random(7).shuffle(idx)
        t = t.take(idx)
    size = -(-t.num_rows // n)
    return [t.slice(i * size, size) for i in range(n)]


@pytest.mark.parametrize("order", ["landed", "shuffled"])
def test_incremental_inventory_matches_batch(spark, odd, tmp_path, order):
    src = str(tmp_path / "landing")
    _land(src, _chunks(odd, 5, order))
    got = Counter(tuple(r) for r in run_incremental_inventory(spark, src, state=str(tmp_path / "state"),
                                                              checkpoint=str(tmp_path / "ckpt")).collect())
    want = Counter(tuple(r) for r in reports.inventory(spark, odd).collect())
    assert got == want


def test_incremental_inventory_resumes(spark, odd, tmp_path):
    src = str(tmp_path / "landing")
    chunks = _chunks(odd, 5, "shuffled")
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    _land(src, chunks[:3])
    run_incremental_inventory(spark, src, state=state, checkpoint=ckpt)
    _land(src, chunks[3:])
    got = Counter(tuple(r) for r in run_incremental_inventory(spark, src, state=state, checkpoint=ckpt).collect())
    want = Counter(tuple(r) for r in reports.inventory(spark, odd).collect())
    assert got == want


def test_late_deliveries_matches_whole_table(spark, odd, tmp_path):
    src = str(tmp_path / "landing")
    _land(src, _chunks(odd, 4, "landed"))
    got = Counter((r.day, r.n_rows, r.n_late, round(r.max_lag_hours, 9))
                  for r in run_late_deliveries(spark, src, sink=str(tmp_path / "out"),
                                               checkpoint=str(tmp_path / "ckpt")).collect())
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW package_files AS SELECT * FROM read_parquet('{odd}/package_files.parquet')")
    want = Counter((d, a, b, round(c, 9)) for d, a, b, c in con.execute(LATE_DELIVERIES_SQL).fetchall())
    assert got == want


def test_late_deliveries_in_any_file_order_and_after_a_restart(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/package_files.parquet")
    source, sink, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    parts = rows.orderBy(F.xxhash64("path", "landed_at")).randomSplit([1.0] * 6, seed=5)
    for part in parts[:3]:
        part.coalesce(1).write.mode("append").parquet(f"{source}/package_files.parquet")
    run_late_deliveries(spark, source, sink=sink, checkpoint=checkpoint)
    for part in parts[3:]:
        part.coalesce(1).write.mode("append").parquet(f"{source}/package_files.parquet")
    got = run_late_deliveries(spark, source, sink=sink, checkpoint=checkpoint)
    whole = all_batches(delivery_counts(rows))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, whole.collect()))


def test_candidates_against_recorded_winners(spark, tmp_path):
    t = [datetime(2026, 1, d) for d in range(1, 6)]
    schema = "path string, modified_at timestamp_ntz, landed_at timestamp_ntz, content binary"

    def versions(rows):
        return spark.createDataFrame([(*r[:3], bytearray(r[3])) for r in rows], schema).withColumn("digest", F.sha2("content", 256))

    recorded = versions([("p1", t[1], t[2], b"b"), ("p2", t[2], t[2], b"m"), ("p3", t[2], t[2], b"m"), ("p4", t[2], t[2], b"m")])
    recorded.write.parquet(f"{tmp_path}/versions/batch_id=1")
    candidates = versions([
        ("p1", t[3], t[3], b"c"),   # later modification: wins
        ("p2", t[2], t[2], b"z"),   # ties both timestamps, greater bytes: wins
        ("p3", t[2], t[2], b"a"),   # ties both timestamps, smaller bytes: loses
        ("p4", t[2], t[2], b"m"),   # exact repeat: changes nothing, but for a replay of its own batch
        ("p5", t[0], t[0], b"n"),   # new path: wins
    ]).union(versions([("p6", t[0], t[4], b"z")]))
    winners = recorded.withColumn("batch_id", F.lit(1)).drop("content").union(
        versions([("p6", t[1], t[1], b"y")]).withColumn("batch_id", F.lit(0)).drop("content"))  # p6: older modification, landed late: loses
    for batch, more in ((2, set()), (1, {("p4", b"m")})):
        got = {(r.path, bytes(r.content)) for r in beats_recorded(candidates, winners, str(tmp_path), batch).collect()}
        assert got == {("p1", b"c"), ("p2", b"z"), ("p5", b"n")} | more


def test_a_replayed_batch_changes_nothing(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/package_files.parquet")
    parts = [rows.filter(F.pmod(F.xxhash64("path", "landed_at"), F.lit(3)) == k) for k in range(3)]
    for batch in (0, 1, 1, 2, 2):
        apply_batch(parts[batch], batch, str(tmp_path))
    assert Counter(map(tuple, current_inventory(spark, str(tmp_path)).collect())) == Counter(map(tuple, reports.inventory(spark, odd).collect()))


def test_waiting_files_are_taken_together(spark, odd, tmp_path, monkeypatch):
    source, batches = str(tmp_path / "landing"), []
    _land(source, _chunks(odd, 5, "shuffled"))
    monkeypatch.setattr(inventory, "apply_batch", lambda rows, batch, state: (batches.append(batch), apply_batch(rows, batch, state)))
    got = Counter(map(tuple, reports.incremental_inventory(spark, source).collect()))
    assert got == Counter(map(tuple, reports.inventory(spark, odd).collect()))
    assert batches == [0]


def test_many_small_files_are_one_batch(spark, tmp_path, monkeypatch):
    made = landing(tmp_path / "made", package_files={f"/p/{k}.dtsx": package(sql(f"Package\\{k}", "SELECT 1")) for k in range(40)})
    table, source, batches = pq.read_table(f"{made}/package_files.parquet"), str(tmp_path / "landing"), []
    _land(source, [table.slice(k, 1) for k in range(40)])
    monkeypatch.setattr(inventory, "apply_batch", lambda rows, batch, state: batches.append(rows.count()))
    reports.incremental_inventory(spark, source)
    assert batches == [40]
