"""Guessed departure airports against the airport nearest to the start of the track."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerostat.operators.origins import infer_origins, nearest_airports
from aerostat.plans import published
from aerostat.plans.jobs import infer_unknown_origins
from aerostat.sources import read_airports
from aerostat.sources.tables import SCHEMAS


def km(a, b):
    from math import asin, cos, radians, sin, sqrt

    (p, q), (r, s) = (tuple(map(radians, x)) for x in (a, b))
    return 2 * 6371 * asin(sqrt(sin((r - p) / 2) ** 2 + cos(p) * cos(r) * sin((s - q) / 2) ** 2))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_at_least_as_good_as_the_nearest_airport(spark, data_root, scratch, folder_name):
    folder = str(data_root / folder_name)
    got = {r["flight_id"]: r for r in infer_unknown_origins(spark, folder).collect()}
    airports = {r["airport_iata"]: (r["latitude"], r["longitude"]) for r in read_airports(spark, folder).collect()}
    starts = {r["flight_id"]: (r["lat"], r["lng"]) for r in published.write_tracks(spark, folder, scratch).where("seq = 1").collect()}
    assert got.keys() == starts.keys()
    right = nearest = 0
    for flight, r in got.items():
        origin = r["origin_airport_iata"]
        assert r["predicted_origin"] in airports
        assert r["held_out"] == (origin in airports and flight[-1] in "01")
        if r["held_out"]:
            right += r["predicted_origin"] == origin
            nearest += min(airports, key=lambda a: (km(starts[flight], airports[a]), a)) == origin
    assert right >= nearest


def test_flights_first_seen_far_out_follow_their_airline(spark):
    """Airline X leaves from A and airline Y from B; all are first seen a little nearer to B."""
    airports = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, 1.0), ("Z", 50.0, 50.0)], "airport_iata string, latitude double, longitude double")
    rows = [(f"f{k}{k % 10}", "A" if k % 2 else "B", "X" if k % 2 else "Y", "Z") for k in range(60)] + [("u1", None, "X", "Z"), ("u2", None, "Y", None), ("u3", "?", None, None)]
    facts = spark.createDataFrame(rows, "flight_id string, origin_airport_iata string, airline_icao string, destination_airport_iata string")
    tracks = facts.select("flight_id", F.lit(1).alias("seq"), F.lit(0.0).alias("lat"), F.lit(0.55).alias("lng"))
    got = {r["flight_id"]: r["predicted_origin"] for r in infer_origins(facts, tracks, airports).collect()}
    assert all(got[i] == o for i, o, _, _ in rows[:60])
    assert (got["u1"], got["u2"]) == ("A", "B") and got["u3"] in ("A", "B") and len(got) == 63


def test_nearest_airports_in_order(spark):
    airports = spark.createDataFrame([("A", 0.0, 179.0), ("B", 0.0, -178.5), ("C", 0.0, 170.0)], "airport_iata string, latitude double, longitude double")
    near = nearest_airports(spark.createDataFrame([(0.0, 179.9)], "lat double, lng double"), airports, 2).first()["near"]
    assert [x["airport_iata"] for x in near] == ["A", "B"]


def test_replies_are_cleaned_and_tracks_merged_once(spark, scratch, monkeypatch):
    """One flight, first seen near A, with a made-up reply."""
    at = dt.datetime(2026, 3, 2, 10)
    reply = '{"trail": [{"lat": 1.0, "lng": 1.1, "ts": 200}, {"lat": 1.0, "lng": 1.0, "ts": 100}]}'
    rows = {
        "flight_listing": [{"snapshot_id": 1, "flight_id": "0000000a", "polled_at": at, "airline_icao": "X"}],
        "detail_fetches": [{"fetch_id": 1, "snapshot_id": 1, "flight_id": "0000000a", "fetched_at": at, "http_status": 200, "payload": reply}],
        "airports": [{"airport_iata": c, "airport_name": c, "country_code": c, "latitude": x, "longitude": x} for c, x in (("A", 1.0), ("B", 9.0))],
        "airlines": [],
    }
    for name, table in rows.items():
        whole = [{f: row.get(f) for f in SCHEMAS[name].names} for row in table]
        spark.createDataFrame(whole, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    calls = []
    for module, name in ((published.cleaning, "clean_flight_records"), (published.tracks, "merge_flight_tracks")):
        step = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *tables, step=step, name=name: calls.append(name) or step(*tables))
    got = published.write_inferred_origins(spark, scratch, f"{scratch}/out").collect()
    assert [tuple(r) for r in got] == [("0000000a", None, False, "A")]
    assert calls == ["clean_flight_records", "merge_flight_tracks"]
