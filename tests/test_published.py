"""Tracks, rotations, registers, the airline list, day spans and archives on hand-built rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from aerostat.operators import aircraft, traffic
from aerostat.operators.reference_lists import AIRLINE_COLUMNS, complete_airlines
from aerostat.operators.tracks import merge_flight_tracks
from aerostat.plans import jobs, published
from aerostat.sources import read_airlines, read_fetches, read_listing
from aerostat.sources.tables import AIRPORTS_SCHEMA, LISTING_SCHEMA
from tests.compare import duck, spark_rows

T0 = dt.datetime(2026, 3, 2, 22, 0, 0)
TRAIL = "flight_id string, snapshot_id long, trail_lat array<double>, trail_lng array<double>, trail_alt array<bigint>, trail_hd array<bigint>, trail_spd array<bigint>, trail_ts array<bigint>"


def sightings(spark, *rows):
    """Made-up listing rows from dicts; ``minute`` is the time after T0."""
    names = LISTING_SCHEMA.fieldNames()
    made = [dict(dict.fromkeys(names), snapshot_id=r["minute"], polled_at=T0 + dt.timedelta(minutes=r["minute"]), registration="R", airline_icao="AAA", aircraft_code="A320") | r for r in rows]
    return spark.createDataFrame([tuple(m[n] for n in names) for m in made], LISTING_SCHEMA)


def test_trails_that_overlap_and_disagree(spark):
    nan = float("nan")
    rows = [
        ("f", 1, [1.0, 0.0], [0.0, 0.0], [11, 10], [1, 1], [5, 5], [20, 10]),
        # The later poll moves second 20, repeats second 30, and has points without position or time.
        ("f", 2, [3.0, 9.0, 2.0, None, nan, 5.0], [0.0, 9.0, 0.0, 1.0, 1.0, 5.0], [None, 1, 12, 1, 1, 1], [2] * 6, [6] * 6, [30, 30, 20, 40, 50, None]),
        ("g", 1, [1.0], [1.0], [1], [1], [1], [7]),
        ("h", 1, [], [], [], [], [], []),
    ]
    got = merge_flight_tracks(spark.createDataFrame(rows, TRAIL)).orderBy("flight_id", "seq").collect()
    assert [tuple(r)[:8] for r in got] == [
        ("f", 1, 10, 0.0, 0.0, 10, 5, 1), ("f", 2, 20, 2.0, 0.0, 12, 6, 2), ("f", 3, 30, 3.0, 0.0, None, 6, 2), ("g", 1, 7, 1.0, 1.0, 1, 1, 1),
    ]
    degree = 6371.0 * 3.141592653589793 / 180
    assert [r["km_flown"] for r in got] == pytest.approx([0, 2 * degree, 3 * degree, 0])


def test_rotations_of_overlapping_flights(spark):
    leg = lambda flight, minute, o, d: dict(flight_id=flight, minute=minute, origin_airport_iata=o, destination_airport_iata=d)
    rows = sightings(
        spark, leg("b", 0, "AAA", None), leg("b", 30, "XXX", "BBB"), leg("b", 30, "XXX", "BBB"), leg("a", 10, "BBB", "CCC"), leg("a", 20, "ZZZ", "CCC"),
        leg("c", 50, "DDD", "N/A"), leg("d", 90, "EEE", "AAA"), dict(leg("x", 5, "AAA", "BBB"), registration="N/A"),
    )
    got = {tuple(r)[1:] for r in aircraft.aircraft_rotations(rows).collect()}
    assert got == {
        ("b", "a", "BBB", "BBB", -1200, True), ("a", "c", "CCC", "DDD", 1800, False), ("c", "d", "N/A", "EEE", 2400, None),
    }


def test_an_airline_that_returns_gets_a_new_period(spark):
    rows = sightings(spark, *[dict(flight_id=f"f{m}", minute=m, airline_icao=a) for m, a in ((1, "AAA"), (2, "AAA"), (3, "BBB"), (4, "N/A"), (5, "AAA"), (5, "AAA"))])
    at = lambda m: T0 + dt.timedelta(minutes=m)
    got = sorted(tuple(r)[1:] for r in aircraft.aircraft_register_history(rows).collect())
    assert got == [(1, "AAA", "A320", at(1), at(3), 2), (2, "BBB", "A320", at(3), at(5), 1), (3, "AAA", "A320", at(5), None, 1)]
    # Polls that come later leave closed periods as they are.
    later = rows.union(sightings(spark, dict(flight_id="z", minute=9, airline_icao="CCC")))
    assert sorted(tuple(r)[1:] for r in aircraft.aircraft_register_history(later).collect())[:2] == got[:2]


def test_completing_the_list_again_adds_nothing(spark, sf001):
    listing, fetches = read_listing(spark, sf001), read_fetches(spark, sf001)
    once = complete_airlines(read_airlines(spark, sf001), listing, fetches)
    assert once.where("source = 'replies'").count() > 0
    twice = complete_airlines(once.select(*AIRLINE_COLUMNS), listing, fetches)
    assert twice.where("source = 'replies'").count() == 0 and twice.count() == once.count()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_aircraft_of_day_spans(spark, data_root, folder_name):
    folder = str(data_root / folder_name)
    exact = {r[:3]: r[3] for r in duck(folder).execute(aircraft.DISTINCT_AIRCRAFT_BY_DAY_SPAN_SQL).fetchall()}
    got = {tuple(r)[:3]: r[3] for r in jobs.aircraft_by_day_span(spark, folder).collect()}
    assert got.keys() == exact.keys()
    off = [abs(got[k] - n) <= max(1, 0.05 * n) for k, n in exact.items()]
    assert sum(off) >= 0.95 * len(off) and all(abs(got[k] - n) <= max(1, 0.15 * n) for k, n in exact.items())


def test_merged_days_of_a_large_fleet(spark):
    rows = spark.range(60_000).selectExpr("'AAA' AS airline_icao", "concat('R', id % 20000) AS registration", "timestamp_seconds(86400 * (id % 5) + 60) AS polled_at")
    # Late rows of a day make a second summary of it.
    parts = [aircraft.daily_aircraft_summaries(rows.where(c)) for c in ("hash(registration) % 3 = 0", "hash(registration) % 3 <> 0")]
    exact = {(a, b): rows.where(f"date_diff(polled_at, DATE '1970-01-01') BETWEEN {a} AND {b}").select("registration").distinct().count() for a in range(5) for b in range(a, 5)}
    day = lambda d: (d - dt.date(1970, 1, 1)).days
    got = {(day(r["first_day"]), day(r["last_day"])): r["approx_aircraft"] for r in aircraft.aircraft_by_day_span(parts[0].union(parts[1])).collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.07 * n for k, n in exact.items())


def test_subtotals_and_unknown_places(spark):
    moves = spark.createDataFrame([("AAA", 3, 1), ("BBB", 2, 2), ("CCC", 1, 0), ("XXX", 5, 5), ("AAA", 1, 1), (None, 9, 9)], "airport_iata string, departures long, arrivals long")
    places = [("AAA", "DE", "Europe/Berlin"), ("BBB", "FR", "Europe/Paris"), ("CCC", "FR", None), ("DDD", "US", "UTC")]
    airports = spark.createDataFrame([(a, None, "n", c, z, 0.0, 0.0, None) for a, c, z in places], AIRPORTS_SCHEMA)
    got = {tuple(r) for r in traffic.airport_movements_rollup(moves, airports).collect()}
    assert got == {
        ("airport", "Europe", "DE", "AAA", 4, 2), ("airport", "Europe", "FR", "BBB", 2, 2), ("airport", None, "FR", "CCC", 1, 0), ("airport", None, None, "XXX", 5, 5),
        ("country", "Europe", "DE", None, 4, 2), ("country", "Europe", "FR", None, 2, 2), ("country", None, "FR", None, 1, 0), ("country", None, None, None, 5, 5),
        ("continent", "Europe", None, None, 6, 4), ("continent", None, None, None, 6, 5), ("all", None, None, None, 12, 9),
    }


def test_archiving_again_changes_nothing(spark, odd, scratch):
    first = published.write_archives(spark, odd, f"{scratch}/first")
    counts = {tuple(r)[:2]: tuple(r)[2:] for r in first.collect()}
    assert any(landed > kept for landed, kept in counts.values())
    kept = spark_rows(spark.read.parquet(f"{scratch}/first/flight_listing"))
    published.write_archives(spark, odd, f"{scratch}/first").collect()
    assert spark_rows(spark.read.parquet(f"{scratch}/first/flight_listing")) == kept
    for name in ("flight_listing", "detail_fetches"):
        spark.read.parquet(f"{scratch}/first/{name}").drop("day").write.parquet(os.path.join(scratch, "again", f"{name}.parquet"))
    again = {tuple(r)[:2]: tuple(r)[2:] for r in published.write_archives(spark, f"{scratch}/again", f"{scratch}/second").collect()}
    assert again == {k: (n, n) for k, (_, n) in counts.items()}


def test_published_flights_are_written_by_first_day(spark, sf001, scratch):
    n = published.write_flight_facts(spark, sf001, scratch).count()
    facts = published.write_flight_facts(spark, sf001, scratch)
    assert facts.count() == n == read_listing(spark, sf001).select("flight_id").distinct().count()
    days = {f"first_day={r[0]}" for r in facts.select("first_day").distinct().collect()}
    assert days == {d for d in os.listdir(f"{scratch}/flight_facts") if d.startswith("first_day=")}
    assert facts.where(F.col("km_flown").isNotNull()).count() > 0
