"""Streams fed several out-of-order files in several micro-batches, against batch results."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerostat.operators import cleaning, listing as L, replies
from aerostat.sources import read_fetches, read_listing
from aerostat.streaming import queries as Q
from aerostat.streaming.sinks import KeyedTable
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    """sf0.01 tables re-landed as folders of 4 files each, the newest rows in the first file."""
    root = str(tmp_path_factory.mktemp("landed"))
    for name, reader, order in (
        ("flight_listing", read_listing, "polled_at"),
        ("detail_fetches", read_fetches, "fetched_at"),
    ):
        reader(spark, sf001).repartitionByRange(4, F.col(order).desc()).write.parquet(
            os.path.join(root, f"{name}.parquet")
        )
    return root


def _landed_listing(spark, root):
    return read_listing(spark, root)


def _run_twice(fn, spark, root, state):
    first = spark_rows(fn(spark, root, state, files_per_batch=1))
    again = spark_rows(fn(spark, root, state, files_per_batch=1))
    assert first == again
    return first


def test_fetch_dedup(spark, landed, scratch):
    got = _run_twice(Q.stream_fetch_dedup, spark, landed, scratch)
    assert got == spark_rows(read_fetches(spark, landed).dropDuplicates(["fetch_id"]))


def test_clean_flights(spark, landed, scratch):
    got = _run_twice(Q.stream_clean_flights, spark, landed, scratch)
    want = cleaning.clean_flight_records(read_listing(spark, landed), read_fetches(spark, landed)).select(
        *Q.STREAM_FLIGHT_COLUMNS
    )
    assert got == spark_rows(want)
    set_aside = spark.read.parquet(os.path.join(scratch, "quarantine")).drop("batch").dropDuplicates(["fetch_id"])
    assert spark_rows(set_aside) == spark_rows(replies.quarantine_bad_fetches(read_fetches(spark, landed)))


def test_latest_position(spark, landed, scratch):
    got = _run_twice(Q.stream_latest_position, spark, landed, scratch)
    want = L.latest_flight_state(read_listing(spark, landed)).select(
        "flight_id", "snapshot_id", "polled_at", "latitude", "longitude", "altitude", "heading", "ground_speed",
        "on_ground",
    )
    assert got == spark_rows(want)


def test_active_counts(spark, landed, scratch):
    got = _run_twice(Q.stream_active_counts_per_poll, spark, landed, scratch)
    want = (
        read_listing(spark, landed).where("on_ground = 0").groupBy("snapshot_id", "airline_icao")
        .agg(F.countDistinct("flight_id").alias("flights"))
    )
    assert got == spark_rows(want)


def test_hourly_windows(spark, landed, scratch):
    got = _run_twice(Q.stream_hourly_airline_windows, spark, landed, scratch)
    w = F.window("polled_at", "1 hour")
    want = (
        read_listing(spark, landed).where("on_ground = 0")
        .groupBy(w.start.alias("window_start"), w.end.alias("window_end"), "airline_icao")
        .agg(F.countDistinct("flight_id").alias("flights"))
    )
    assert got == spark_rows(want)


def test_sessions(spark, landed, scratch):
    got = _run_twice(Q.stream_flight_sessions, spark, landed, scratch)
    rows = read_listing(spark, landed).dropDuplicates(["snapshot_id", "flight_id"])
    assert got == spark_rows(Q.sessions(rows).select("flight_id", "session_start", "session_end", "sightings"))


def test_emergency_alerts(spark, odd, scratch):
    got = spark_rows(Q.stream_emergency_alerts(spark, odd, scratch))
    listing = read_listing(spark, odd).where(F.col("squawk").isin("7500", "7600", "7700"))
    want = listing.groupBy("flight_id", "squawk").agg(
        F.min(F.struct("polled_at", "snapshot_id", "latitude", "longitude")).alias("f")
    ).select("flight_id", "squawk", "f.polled_at", "f.snapshot_id", "f.latitude", "f.longitude")
    assert got == spark_rows(want)


def test_an_alert_is_written_once(spark, scratch):
    """A later sighting of the same code, landing in a second batch, writes nothing."""
    landed, state = os.path.join(scratch, "landed"), os.path.join(scratch, "state")
    for minute in (0, 5):
        # Made-up sightings of one flight with an emergency code.
        row = spark.range(1).selectExpr(
            f"{minute}L AS snapshot_id", "'0a1b2c3d' AS flight_id", f"TIMESTAMP '2026-03-02 00:0{minute}:00' AS polled_at",
            "50.0D AS latitude", "8.0D AS longitude", "'7700' AS squawk",
        )
        row.write.mode("append").parquet(f"{landed}/flight_listing.parquet")
        alerts = Q.stream_emergency_alerts(spark, landed, state)
        assert [r.snapshot_id for r in alerts.collect()] == [0]
    assert spark.read.parquet(os.path.join(state, "table")).count() == 1


@pytest.mark.parametrize("groups", [False, True])
def test_a_keyed_table_reads_merged_batches_once(spark, scratch, groups):
    table = KeyedTable(os.path.join(scratch, "t"), StructType.fromDDL("k long, v long"), ["k"], groups, merge_every=3)
    want = {}
    for batch in [0, 1, 2, 2, 3, 4, 5, 5, 6]:  # Two batches are replayed after their merge.
        rows = [(k, 10 * batch + copy) for k in (batch % 4, 7) for copy in range(1 + groups)]
        before = sorted(tuple(r) for r in table.read_before(spark, batch).collect())
        if batch not in want:
            assert before == (sorted(want[batch - 1]) if batch else [])
        want[batch] = [r for r in want.get(batch - 1, []) if r[0] not in {k for k, _ in rows}] + rows
        table.write(spark.createDataFrame(rows, "k long, v long"), batch)
        assert sorted(tuple(r) for r in table.read(spark).collect()) == sorted(want[batch])
    files = table.read(spark).inputFiles()
    assert any("t_merged/batch=000000000005" in f for f in files)


def test_late_rows_are_behind_the_watermark(spark, landed, scratch):
    out = Q.stream_late_row_audit(spark, landed, scratch, files_per_batch=1)
    assert out.where("polled_at >= watermark OR late_by_seconds <= 0").count() == 0


def test_late_rows_match_a_scan_in_landing_order(spark, sf001, scratch):
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(sf001, "flight_listing.parquet"), columns=["snapshot_id", "flight_id", "polled_at"])
    want, seen = set(), None
    for sid, fid, ts in zip(*(table.column(c).to_pylist() for c in ("snapshot_id", "flight_id", "polled_at"))):
        ts = ts.replace(tzinfo=None)
        if seen is not None:
            mark = seen.timestamp() - 600
            if ts.timestamp() < mark:
                want.add((sid, fid, int(mark - ts.timestamp())))
        seen = ts if seen is None or ts > seen else seen
    out = Q.stream_late_row_audit(spark, sf001, scratch, block_rows=100)
    got = {(r.snapshot_id, r.flight_id, r.late_by_seconds) for r in out.collect()}
    assert want and got == want
