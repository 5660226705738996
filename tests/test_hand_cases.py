"""Hand-built replies, listing rows and reports with known results."""

import datetime as dt
import functools
import json

import pytest
from pyspark.sql import DataFrame

from aerostat.operators import cleaning, replies
from aerostat.operators.listing import validate_listing_rows
from aerostat.plans import report
from aerostat.session import fresh_folder, work_folder
from aerostat.sources.fetcher import fetch_details, land_fetches
from aerostat.sources.tables import FETCHES_SCHEMA, LISTING_SCHEMA

T0 = dt.datetime(2026, 3, 2)


def fetches(spark, bodies, flight="0000000a"):
    rows = [(k, 1, flight, T0 + dt.timedelta(seconds=k), 200, body) for k, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, FETCHES_SCHEMA)


def listing(spark, flights):
    blank = {f.name: None for f in LISTING_SCHEMA}
    known = {"snapshot_id": 1, "polled_at": T0, "latitude": 1.0, "longitude": 1.0, "on_ground": 0, "ground_speed": 9, "heading": 9}
    return spark.createDataFrame([tuple((blank | known | {"flight_id": f}).values()) for f in flights], LISTING_SCHEMA)


def test_a_reply_is_valid_only_as_a_whole(spark):
    # Deliberately corrupted bodies, made up for the test.
    bodies = ['{"a":1}', ' {"a":1}\n', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1},2', "", "null", "[1]", '"x"', '{"a":']
    got = {r["fetch_id"]: r["outcome"] for r in replies.reply_outcomes(fetches(spark, bodies)).collect()}
    bad, other = "not_json", "not_object"
    assert [got[k] for k in range(1, 12)] == ["valid", "valid", bad, bad, bad, bad, bad, other, other, other, bad]
    flights = cleaning.clean_flight_records(listing(spark, ["0000000a"]), fetches(spark, bodies))
    assert [r["fetch_id"] for r in flights.collect()] == [2]


def test_deep_time_details_and_large_trail_integers(spark):
    deep = 5
    for k in range(12):
        deep = {f"k{k}": deep}
    body = json.dumps({"time_details": deep, "trail": [{"lat": 1, "lng": 2.5, "ts": 9007199254740993, "alt": 7.9}]})
    tables = listing(spark, ["0000000a"]), fetches(spark, [body])
    assert [tuple(r)[2:] for r in cleaning.time_details_long(*tables).collect()] == [("_".join(f"k{k}" for k in range(11, -1, -1)), 5)]
    flight = cleaning.clean_flight_records(*tables).first()
    assert flight["trail_ts"] == [9007199254740993] and flight["trail_alt"] == [7] and flight["trail_lat"] == [1.0]


def test_a_flight_id_with_a_line_break_breaks_the_rule(spark):
    assert [r["flight_id"] for r in validate_listing_rows(listing(spark, ["0000000a", "0000000b\n"])).collect()] == ["0000000b\n"]


def test_flights_to_refetch(spark):
    tried = fetches(spark, ["<html>", "[1]"]).union(fetches(spark, ["{}"], "0000000b").selectExpr("fetch_id + 10", "* except (fetch_id)"))
    got = replies.flights_to_refetch(listing(spark, ["0000000a", "0000000b", "0000000c", "0000000c"]), tried).collect()
    assert sorted((r["flight_id"], r["attempts"], r["last_reason"]) for r in got) == [("0000000a", 2, "not_object"), ("0000000c", 0, None)]


def test_replay_stops_at_the_first_valid_reply(spark):
    recorded = [(1, "0000000a", k, s, b) for k, s, b in [(1, 503, None), (2, 200, "{}"), (2, 200, "{}"), (3, 200, "{}")]]
    recorded += [(1, "0000000b", k, 429, None) for k in range(1, 8)] + [(1, "0000000d", 1, 200, "{}")]
    table = spark.createDataFrame(recorded, "snapshot_id bigint, flight_id string, attempt int, http_status int, body string")
    got = replies.replay_requests(listing(spark, ["0000000a", "0000000b", "0000000e"]), table).collect()
    assert sorted((r["flight_id"][-1], r["attempt"]) for r in got) == [("a", 1), ("a", 2), *[("b", k) for k in range(1, 6)], ("e", 1)]
    assert {r["outcome"] for r in got if r["flight_id"] == "0000000e"} == {"not_recorded"}


def test_reports_keep_text_and_order(spark, scratch):
    rows = [(1, " lead", 2), (1, 'a "b", c', 5), (1, "two\nlines", 3), (2, "lead", 1)]
    df = spark.createDataFrame(rows, "snapshot_id bigint, name string, count bigint")
    summary = report.read_report_summary(spark, report.write_report({"names": df}, scratch)).first()
    assert (summary["rows"], summary["files"]) == (4, 2)
    back = spark.read.schema(df.schema).options(**report.CSV_OPTIONS).csv(f"{scratch}/names/poll=1").collect()
    assert [tuple(r) for r in back] == [rows[1], rows[2], rows[0]]


def test_state_is_found_again_and_results_are_not_overwritten(spark):
    assert fresh_folder(spark, "landed", "x") != fresh_folder(spark, "landed", "x")
    assert work_folder(spark, "state", "x") != work_folder(spark, "state", "x")
    spark.conf.set("spark.aerostat.workDir", "/tables/")
    try:
        assert work_folder(spark, "state", "x") == work_folder(spark, "state", "x") != work_folder(spark, "state", "y")
        assert work_folder(spark, "state", "x").startswith("/tables/state/")
    finally:
        spark.conf.unset("spark.aerostat.workDir")


@pytest.mark.parametrize("levels", [40, 130])
def test_time_details_of_any_shape(spark, levels):
    """Braces in a string, many objects side by side, and one reply that nests far deeper than all others."""
    deep = 7
    for _ in range(levels):
        deep = {"k": deep}
    many = {f"g{k}": {"x": k, "note": '{"' * 400 + "\\"} for k in range(300)}
    tables = listing(spark, ["0000000a", "0000000b"]), fetches(spark, [json.dumps({"time_details": many})]).union(
        fetches(spark, [json.dumps({"time_details": {"deep": deep, "e": {}}})], "0000000b").selectExpr("fetch_id + 10", "* except (fetch_id)")
    )
    got = {tuple(r)[1:] for r in cleaning.time_details_long(*tables).collect()}
    want = {("0000000a", f"g{k}_x", k) for k in range(300)} | {("0000000a", f"g{k}_note", 0) for k in range(300)}
    assert got == want | {("0000000b", "deep" + "_k" * levels, 7)}


def test_text_of_other_json_values(spark):
    values = {
        '"true"': "true", "true": "True", "false": "False", "null": "None", "12": "12", "-7": "-7", "12345678901234567890": "12345678901234567890",
        "1.50": "1.5", "1.0": "1.0", "1e3": "1000.0", "1E7": "10000000.0", "25e-5": "0.00025", "123456789.125": "123456789.125", "[1, true]": "[1,true]", '{"b": "x"}': '{"b":"x"}',
    }
    ids = [f"{k:08x}" for k in range(len(values))]
    replies_ = [fetches(spark, [f'{{"airline_name": {v}}}'], i).selectExpr(f"fetch_id + {k} AS fetch_id", "* except (fetch_id)") for k, (i, v) in enumerate(zip(ids, values))]
    flights = cleaning.clean_flight_records(listing(spark, ids), functools.reduce(DataFrame.union, replies_)).collect()
    assert {r["flight_id"]: r["airline_name"] for r in flights} == dict(zip(ids, values.values()))


def test_the_last_of_repeated_keys_counts(spark):
    body = '{"airline_name": "A", "time_details": {"real": {"departure": 1, "departure": 2}}, "airline_name": "B"}'
    flight = cleaning.clean_flight_records(listing(spark, ["0000000a"]), fetches(spark, [body])).first()
    assert (flight["airline_name"], flight["time_details_real_departure"]) == ("B", 2)


def test_fetching_asks_until_a_valid_reply(spark, scratch):
    """A made-up client that fails first, always, or never."""

    def make_client():
        asked = {}

        def client(flight_id):
            asked[flight_id] = asked.get(flight_id, 0) + 1
            if flight_id == "0000000b":
                raise TimeoutError
            return (200, "{}") if flight_id == "0000000a" or asked[flight_id] == 3 else (200, "<html>") if asked[flight_id] == 1 else (503, None)

        return client

    listed = listing(spark, ["0000000a", "0000000a", "0000000b", "0000000c"])
    land_fetches(fetch_details(listed, make_client, concurrency=2, backoff_seconds=0), f"{scratch}/fetched")
    got = spark.read.parquet(f"{scratch}/fetched").orderBy("flight_id", "fetch_id").collect()
    assert len({r["fetch_id"] for r in got}) == len(got)
    asked = {i: [r["http_status"] for r in got if r["flight_id"] == i] for i in ("0000000a", "0000000b", "0000000c")}
    assert asked == {"0000000a": [200], "0000000b": [None] * 5, "0000000c": [200, 503, 200]}
