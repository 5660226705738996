"""Listing analyses on hand-built rows, including odd ones."""

import datetime as dt
import itertools
import math
import random

from pyspark.sql import Row

from aerostat.operators import listing as L
from aerostat.operators.geospatial import airborne_proximity_pairs
from aerostat.sources.tables import LISTING_SCHEMA

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def _row(snapshot_id, flight_id, **kw):
    base = dict(
        snapshot_id=snapshot_id, flight_id=flight_id, polled_at=T0 + dt.timedelta(minutes=snapshot_id),
        callsign="AAA1", registration="N/A", airline_icao="AAA", aircraft_code="A320", latitude=1.0,
        longitude=2.0, altitude=30000, heading=90, ground_speed=400, vertical_speed=0, squawk="1200", on_ground=0,
        origin_airport_iata="AAA", destination_airport_iata="BBB",
    )
    base.update(kw)
    return Row(**base)


def _frame(spark, rows):
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def test_cruise_altitude_counts_a_flight_under_each_type(spark):
    df = _frame(spark, [
        _row(1, "aaaaaaa1", aircraft_code="A320", altitude=30000),
        _row(2, "aaaaaaa1", aircraft_code="A321", altitude=36000),
        _row(1, "aaaaaaa2", aircraft_code="A320", altitude=20000),
        _row(1, "aaaaaaa3", aircraft_code=None, altitude=10000),
        _row(1, "aaaaaaa4", aircraft_code="B738", altitude=0, on_ground=1),
    ])
    got = {r.aircraft_code: (r.flights, r.avg_peak_altitude, r.max_altitude)
           for r in L.cruise_altitude_by_type(df).collect()}
    assert got == {"A320": (2, 28000.0, 36000), "A321": (1, 36000.0, 36000), None: (1, 10000.0, 10000)}


def test_every_listing_rule(spark):
    df = _frame(spark, [
        _row(1, "aaaaaaa1"),
        _row(1, "aaaaaaa2", latitude=95.0, longitude=-181.0),
        _row(1, "aaaaaaa3", on_ground=None, ground_speed=None, heading=None),
        _row(1, "aaaaaaa4", on_ground=2, ground_speed=1001, heading=360),
        _row(1, "AAAAAAA5", latitude=0.0, longitude=0.0),
        _row(1, "aaaaaa6"),
        _row(1, "aaaaaaa7"),
        _row(1, "aaaaaaa7"),
    ])
    got = {(r.flight_id, r.rule) for r in L.validate_listing_rows(df).collect()}
    assert got == {
        ("aaaaaaa2", "lat_range"), ("aaaaaaa2", "lng_range"),
        ("aaaaaaa3", "on_ground_value"), ("aaaaaaa3", "speed_range"), ("aaaaaaa3", "heading_range"),
        ("aaaaaaa4", "on_ground_value"), ("aaaaaaa4", "speed_range"), ("aaaaaaa4", "heading_range"),
        ("AAAAAAA5", "flight_id_format"), ("AAAAAAA5", "lost_position"),
        ("aaaaaa6", "flight_id_format"),
        ("aaaaaaa7", "duplicate_listing"),
    }


def test_emergency_codes_and_copies(spark):
    df = _frame(spark, [
        _row(1, "aaaaaaa1", squawk="7500"),
        _row(1, "aaaaaaa1", squawk="7500"),
        _row(2, "aaaaaaa1", squawk="7600"),
        _row(2, "aaaaaaa2", squawk="7700"),
        _row(2, "aaaaaaa3", squawk="7700 "),
        _row(3, "aaaaaaa4", squawk=None),
    ])
    got = sorted((r.snapshot_id, r.flight_id, r.meaning) for r in L.emergency_squawk_alerts(df).collect())
    assert got == [(1, "aaaaaaa1", "unlawful_interference"), (2, "aaaaaaa1", "radio_failure"),
                   (2, "aaaaaaa2", "emergency")]


def test_latest_state_prefers_later_poll_time_then_snapshot(spark):
    df = _frame(spark, [
        _row(1, "aaaaaaa1", latitude=1.0),
        _row(3, "aaaaaaa1", latitude=3.0, polled_at=T0 + dt.timedelta(minutes=2)),
        _row(2, "aaaaaaa1", latitude=2.0, polled_at=T0 + dt.timedelta(minutes=2)),
    ])
    r = L.upsert_latest_flight_state(df).first()
    assert (r.snapshot_id, r.latitude, r.sightings) == (3, 3.0, 3)
    assert r.first_seen == T0 + dt.timedelta(minutes=1) and r.last_seen == T0 + dt.timedelta(minutes=2)


def test_close_pairs_equal_a_plain_search(spark):
    """Flights crowded around a pole, the date line, (0, 0) and the edges of cells, compared all with all."""
    rng = random.Random(5)
    rows = []
    for k, (lat, lng) in enumerate([(89.99, 0.0), (10.0, 179.99), (0.0, 0.0), (45.0, 45.0)] * 40):
        lat, lng = min(lat + rng.uniform(-0.1, 0.1), 90.0), lng + rng.uniform(-0.1, 0.1)
        rows.append(_row(k % 2, f"{k:08d}", latitude=lat, longitude=lng - 360 if lng > 180 else lng, altitude=rng.randrange(-500, 6000)))
    pairs = airborne_proximity_pairs(_frame(spark, rows))
    want = set()
    for a, b in itertools.combinations(rows, 2):
        p, q = math.radians(a.latitude), math.radians(b.latitude)
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b.longitude - a.longitude) / 2) ** 2
        if a.snapshot_id == b.snapshot_id and 2 * 6371 * math.asin(math.sqrt(h)) < 9.26 and abs(a.altitude - b.altitude) < 1000:
            want.add((a.snapshot_id, a.flight_id, b.flight_id))
    got = [(r.snapshot_id, r.flight_id_a, r.flight_id_b) for r in pairs.collect()]
    assert len(want) > 100 and sorted(got) == sorted(want)
    # The copies of a large table don't fit the memory of one process.
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().toString()
