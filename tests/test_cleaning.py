"""Cleaning rules on small made-up replies, including malformed ones."""

import datetime as dt

from pyspark.sql import Row

from aerostat.operators import cleaning, replies
from aerostat.sources.tables import FETCHES_SCHEMA, LISTING_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)

# Made-up replies for the test: a good one, one with odd trail elements and
# typed leaves, and several bodies that are not JSON objects.
GOOD = (
    '{"airline_name": null, "aircraft_model": "Airbus A320", "origin_airport_name": 5,'
    ' "aircraft_history": [{"x": 1}], "aircraft_images": {"x": []},'
    ' "time_details": {"scheduled": {"departure": 1700000000, "arrival": null},'
    ' "other": {"eta": "soon", "updated": 12.7}, "historical": {"flighttime": "12", "delay": true}, "empty": {}},'
    ' "trail": [{"alt": 1000, "hd": 90, "lat": 0, "lng": 1.5, "spd": 300, "ts": 1700000060},'
    ' {"alt": 0.9, "hd": 90, "lat": null, "lng": 0.5, "spd": 0, "ts": 1700000000}]}'
)
ODD_TRAIL = (
    '  {"time_details": {"real": {"departure": -3.9}}, "trail": [null, 3, {"lat": "12.5", "lng": 2, "ts": true},'
    ' {"lat": 1.25, "alt": 7.9}]}  '
)


def _frames(spark):
    listing = spark.createDataFrame(
        [
            Row(snapshot_id=1, flight_id="aaaaaaa1", polled_at=T0, callsign=None, registration="N/A",
                airline_icao="AAA", aircraft_code="A320", latitude=1.0, longitude=2.0, altitude=0, heading=0,
                ground_speed=None, vertical_speed=0, squawk="1200", on_ground=0, origin_airport_iata="AAA",
                destination_airport_iata="BBB"),
            Row(snapshot_id=1, flight_id="aaaaaaa2", polled_at=T0, callsign=None, registration="N/A",
                airline_icao="N/A", aircraft_code="A320", latitude=1.0, longitude=2.0, altitude=0, heading=0,
                ground_speed=431, vertical_speed=0, squawk="1200", on_ground=None, origin_airport_iata="AAA",
                destination_airport_iata="BBB"),
        ],
        LISTING_SCHEMA,
    )
    rows = [
        (1, 1, "aaaaaaa1", T0, 200, GOOD),
        (2, 1, "aaaaaaa1", T0 + dt.timedelta(seconds=5), 200, "<html>"),
        (3, 1, "aaaaaaa2", T0, 200, ODD_TRAIL),
        (4, 1, "aaaaaaa2", T0 + dt.timedelta(seconds=9), 503, '{"error": "x"}'),
        (5, 1, "aaaaaaa2", T0 + dt.timedelta(seconds=9), None, None),
        (6, 1, "aaaaaaa2", T0, 200, '"pay"'),
        (7, 1, "aaaaaaa2", T0, 200, "[1]"),
        (8, 1, "aaaaaaa2", T0, 200, ""),
        (8, 1, "aaaaaaa2", T0, 200, ""),
    ]
    fetches = spark.createDataFrame(rows, FETCHES_SCHEMA)
    return listing, fetches


def test_clean_rows(spark):
    listing, fetches = _frames(spark)
    out = {r.flight_id: r for r in cleaning.clean_flight_records(listing, fetches).collect()}
    good, odd = out["aaaaaaa1"], out["aaaaaaa2"]
    assert good.fetch_id == 1 and odd.fetch_id == 3
    assert (good.on_ground, good.ground_speed, good.airline_icao) == ("0", "None", "AAA")
    assert (odd.on_ground, odd.ground_speed) == ("None", "431")
    assert good.airline_name == "None" and good.aircraft_model == "Airbus A320"
    assert good.origin_airport_name == "5" and good.destination_airport_name == "None"
    assert good.time_details_scheduled_departure == 1700000000
    assert good.time_details_scheduled_arrival == 0
    assert good.time_details_other_eta == 0 and good.time_details_other_updated == 12
    assert good.time_details_historical_flighttime == 0 and good.time_details_historical_delay == 1
    assert good.trail_lat == [0.0, None] and good.trail_lng == [1.5, 0.5]
    assert good.trail_alt == [1000, 0] and good.trail_ts == [1700000060, 1700000000]
    assert odd.time_details_real_departure == -3
    assert odd.trail_lat == [None, None, None, 1.25]
    assert odd.trail_lng == [None, None, 2.0, None]
    assert odd.trail_ts == [None, None, None, None]
    assert odd.trail_alt == [None, None, None, 7]
    assert "aircraft_history" not in cleaning.clean_flight_records(listing, fetches).columns


def test_quarantine_reasons(spark):
    _, fetches = _frames(spark)
    got = {r.fetch_id: r.reason for r in replies.quarantine_bad_fetches(fetches).collect()}
    assert got == {2: "not_json", 4: "http_error", 5: "timeout", 6: "not_object", 7: "not_object", 8: "not_json"}


def test_time_details_long(spark):
    listing, fetches = _frames(spark)
    got = {(r.flight_id, r.path): r.value for r in cleaning.time_details_long(listing, fetches).collect()}
    assert got[("aaaaaaa1", "scheduled_departure")] == 1700000000
    assert got[("aaaaaaa1", "other_eta")] == 0
    assert got[("aaaaaaa1", "historical_delay")] == 1
    assert got[("aaaaaaa2", "real_departure")] == -3
    assert not any(p.startswith("empty") for _, p in got)


def test_trail_points_keep_positions(spark):
    listing, fetches = _frames(spark)
    pts = cleaning.trail_points(listing, fetches).where("flight_id = 'aaaaaaa2'").orderBy("pos").collect()
    assert [p.pos for p in pts] == [0, 1, 2, 3]
    assert pts[3].lat == 1.25


def test_time_detail_collisions_keep_the_later_key(spark):
    listing, _ = _frames(spark)
    # Made-up replies whose time details contain two paths that join to "a_b".
    rows = [
        (1, 1, "aaaaaaa1", T0, 200, '{"time_details": {"a_b": 1, "a": {"b": 2.9}, "z": {}}}'),
        (2, 1, "aaaaaaa2", T0, 200, '{"time_details": {"a": {"b": 2}, "a_b": "x", "c": [1]}}'),
    ]
    fetches = spark.createDataFrame(rows, FETCHES_SCHEMA)
    got = {(r.flight_id, r.path): r.value for r in cleaning.time_details_long(listing, fetches).collect()}
    assert got == {("aaaaaaa1", "a_b"): 2, ("aaaaaaa2", "a_b"): 0, ("aaaaaaa2", "c"): 0}
