"""Whole runs: CSV report folders and the resumable incremental load."""

import glob
import os

from pyspark.sql import functions as F

from aerostat.operators import cleaning
from aerostat.plans import incremental, report
from aerostat.sources import read_fetches, read_listing
from tests.compare import spark_rows


def test_report_writes_one_headed_csv_per_result(spark, sf001, scratch):
    summary = {r.report: r for r in report.export_report_csv(spark, sf001, scratch).collect()}
    assert set(summary) == set(report.REPORTS)
    flights = cleaning.clean_flight_records(read_listing(spark, sf001), read_fetches(spark, sf001))
    built = report.build_report(flights)
    for name, row in summary.items():
        files = glob.glob(os.path.join(scratch, name, "poll=*", "part-*.csv"))
        assert len(files) == row.files == built[name].select("snapshot_id").distinct().count()
        with open(files[0]) as fh:
            header = fh.readline().strip().split(",")
        assert header == built[name].columns
        assert row.rows == built[name].count()
    # A second run replaces the files instead of adding to them.
    again = {r.report: r for r in report.export_report_csv(spark, sf001, scratch).collect()}
    assert {k: (v.rows, v.files) for k, v in again.items()} == {k: (v.rows, v.files) for k, v in summary.items()}


def _expected(spark, folder):
    flights = cleaning.clean_flight_records(read_listing(spark, folder), read_fetches(spark, folder))
    return spark_rows(flights.select(*incremental.LOADED_COLUMNS))


def test_incremental_load_resumes_and_is_idempotent(spark, sf001, scratch):
    table = os.path.join(scratch, "table")
    part = incremental.load_flights_incremental(spark, sf001, table, max_polls=2)
    assert part.select("snapshot_id").distinct().count() == 2
    full = incremental.load_flights_incremental(spark, sf001, table)
    assert spark_rows(full) == _expected(spark, sf001)
    assert incremental.pending_polls(spark, sf001, table).isEmpty()
    assert spark_rows(incremental.load_flights_incremental(spark, sf001, table)) == _expected(spark, sf001)


def test_incremental_load_takes_late_replies(spark, sf001, scratch):
    """Replies landing after their poll was committed replace the poll's rows."""
    early = os.path.join(scratch, "early")
    fetches = read_fetches(spark, sf001)
    cutoff = fetches.agg(F.expr("percentile_approx(fetch_id, 0.8)")).first()[0]
    for name in ("flight_listing", "snapshots", "airports", "airlines"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{early}/{name}.parquet")
    fetches.where(F.col("fetch_id") <= cutoff).write.parquet(f"{early}/detail_fetches.parquet")
    table = os.path.join(scratch, "table")
    incremental.load_flights_incremental(spark, early, table)
    late = os.path.join(scratch, "late")
    for name in ("flight_listing", "snapshots", "airports", "airlines", "detail_fetches"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{late}/{name}.parquet")
    assert not incremental.pending_polls(spark, late, table).isEmpty()
    assert spark_rows(incremental.load_flights_incremental(spark, late, table)) == _expected(spark, sf001)


def test_flight_state_merge_is_order_free_and_idempotent(spark, sf001, scratch):
    from aerostat.operators.listing import upsert_latest_flight_state
    from aerostat.plans import flight_state

    listing = read_listing(spark, sf001)
    polls = sorted(r.snapshot_id for r in listing.select("snapshot_id").distinct().collect())
    half = polls[len(polls) // 2]
    table = os.path.join(scratch, "state")
    # Newer polls first, then older ones, then everything again.
    flight_state.merge_into(spark, table, listing.where(F.col("snapshot_id") >= half))
    flight_state.merge_into(spark, table, listing.where(F.col("snapshot_id") < half))
    state = flight_state.merge_into(spark, table, listing)
    got = spark_rows(flight_state.current_flight_state(state))
    assert got == spark_rows(upsert_latest_flight_state(listing))


def test_an_unfinished_state_version_is_not_read(spark, sf001, scratch):
    from aerostat.plans import flight_state

    state = spark_rows(flight_state.merge_into(spark, scratch, read_listing(spark, sf001)))
    # What a run leaves that stops while it writes the next version.
    spark.createDataFrame([], flight_state.STATE_SCHEMA).write.parquet(os.path.join(scratch, "v=2"))
    again, version = flight_state.read_state(spark, scratch)
    assert version == 1 and spark_rows(again) == state


def test_landing_writes_rejects_apart_from_accepted(spark, odd, scratch):
    from aerostat.plans import landing

    rejected = landing.land_listing_checks(spark, odd, scratch)
    accepted = spark.read.parquet(os.path.join(scratch, "accepted"))
    listing = read_listing(spark, odd)
    keys = listing.select("snapshot_id", "flight_id").distinct().count()
    assert accepted.count() + rejected.select("snapshot_id", "flight_id").distinct().count() == keys
    assert accepted.join(rejected, ["snapshot_id", "flight_id"]).count() == 0


def test_report_files_are_written_by_several_tasks(spark, scratch):
    """Small polls too: creating a file for each takes longer than filling it."""
    counts = spark.range(80).selectExpr("id % 40 AS snapshot_id", "id AS count")
    summary = report.read_report_summary(spark, report.write_report({"counts": counts}, scratch)).first()
    files = glob.glob(os.path.join(scratch, "counts", "poll=*", "part-*.csv"))
    assert (summary.rows, summary.files) == (80, 40) and len(files) == 40
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 4


def test_report_files_have_no_checksum_files_beside_them(spark, scratch):
    """Each would cost as much time as the report file itself."""
    counts = spark.range(6).selectExpr("id % 3 AS snapshot_id", "id AS count")
    for _ in range(2):
        report.write_report({"counts": counts}, scratch)
    names = sorted(name for _, _, files in os.walk(scratch) for name in files)
    assert names[0] == "_SUCCESS" and len(names) == 4 and all(n.endswith(".csv") for n in names[1:])
