"""Per-poll analyses on twelve hand-built flights with known answers.

The rows cover ties, unknown values ('N/A', 'None'), a trail crossing the
antimeridian, one through the pole, unequal coordinate arrays, empty trails
and grounded flights.  Expected values were worked out by hand.
"""

import pytest

from aerostat.operators import snapshot_analyses as S
from aerostat.operators.cleaning import FLIGHT_COLUMNS, TIME_COLUMNS

# Airport name -> (time zone, country).
AIRPORTS = {
    "Paris": ("Europe/Paris", "FR"),
    "London": ("Europe/London", "GB"),
    "Newark": ("America/New_York", "US"),
    "Salta": ("America/Argentina/Salta", "AR"),
    "Tokyo": ("Asia/Tokyo", "JP"),
    "N/A": ("N/A", "N/A"),
}

# id, on_ground, airline, model, origin, destination, speed, trail_lat, trail_lng
FLIGHTS = [
    ("f01", "0", "AAA", "Airbus A320", "Paris", "London", "400", [0.0, 0.0], [0.0, 1.0]),
    ("f02", "0", "AAA", "Airbus A320", "Paris", "London", "420", [0.0, None, 0.0], [0.0, 50.0, 2.0]),
    ("f03", "0", "BBB", "Boeing 777", "Paris", "Newark", "500", [0.0, 0.0, 90.0], [0.0, 90.0, 90.0]),
    ("f04", "0", "BBB", "Boeing 737", "London", "Paris", "N/A", [], []),
    ("f05", "1", "AAA", "Embraer E190", "Paris", "London", "0", [0.0, 0.0, 0.0], [0.0, 170.0, 0.0]),
    ("f06", "0", "N/A", "N/A", "N/A", "N/A", "100", [10.0], [10.0]),
    ("f07", "0", "CCC", "De Havilland Dash 8", "Salta", "Newark", "250", [0.0, 0.0], [179.5, -179.5]),
    ("f08", "0", "CCC", "Boeing 737", "Newark", "Tokyo", "480", [0.0, 0.0, 0.0], [0.0, 1.0, 0.0]),
    ("f09", "1", "BBB", "Airbus A350", "Paris", "Tokyo", "0", [], []),
    ("f10", "0", "N/A", "Airbus A320", "Salta", "London", "None", [0.0, 0.0, 5.0], [0.0, 3.0]),
    ("f11", "0", "N/A", "Boeing 737", "Salta", "London", "350", [None, None], [1.0, 2.0]),
    ("f12", "1", "DDD", "Airbus A320", "Salta", "London", "0", [], []),
]


@pytest.fixture(scope="module")
def flights(spark):
    rows = []
    for i, (fid, og, al, model, o, d, spd, lat, lng) in enumerate(FLIGHTS):
        rows.append(
            (1, fid, i, og, spd, al, al, model, o, AIRPORTS[o][0], AIRPORTS[o][1], d, AIRPORTS[d][0],
             *([0] * len(TIME_COLUMNS)), lat, lng, [], [], [], [])
        )
    schema = (
        "snapshot_id bigint, flight_id string, fetch_id bigint, on_ground string, ground_speed string, "
        "airline_icao string, airline_name string, aircraft_model string, origin_airport_name string, "
        "origin_airport_timezone_name string, origin_airport_country_code string, destination_airport_name string, "
        "destination_airport_timezone_name string, "
        + ", ".join(f"{c} bigint" for c in TIME_COLUMNS)
        + ", trail_lat array<double>, trail_lng array<double>, trail_alt array<bigint>, trail_hd array<bigint>, "
        "trail_spd array<bigint>, trail_ts array<bigint>"
    )
    df = spark.createDataFrame(rows, schema)
    assert df.columns == list(FLIGHT_COLUMNS)
    return df


def _rows(df, *cols, digits=3):
    out = set()
    for r in df.select(*cols).collect():
        out.add(tuple(round(x, digits) if isinstance(x, float) else x for x in r))
    return out


def test_busiest_airline_breaks_ties_by_code(flights):
    assert _rows(S.busiest_airline(flights), "airline_icao", "count") == {("AAA", 2)}


def test_continent_pairs(flights):
    got = _rows(S.continent_pair_airline_counts(flights), "origin_airport_continent",
                "destination_airport_continent", "airline_icao", "count")
    assert got == {("Europe", "Europe", "AAA", 2), ("America", "America", "CCC", 1), ("America", "Asia", "CCC", 1),
                   ("Europe", "America", "BBB", 1), ("Europe", "Europe", "BBB", 1)}


def test_route_distances_and_longest(flights):
    routes = S.route_distances(flights)
    got = dict(_rows(routes, "flight_id", "route_distance"))
    assert got == {"f01": 111.195, "f02": 222.39, "f03": 20015.087, "f04": 0.0, "f06": 0.0, "f07": 111.195,
                   "f08": 222.39, "f10": 333.585, "f11": 0.0}
    assert _rows(S.longest_route(routes), "flight_id", "route_distance") == {("f03", 20015.087)}
    assert _rows(S.avg_route_distance_by_continent(routes), "origin_airport_continent", "avg_route_distance") == {
        ("America", 166.792), ("Europe", 5087.168), ("N", 0.0)}


def test_manufacturers_and_models(flights):
    assert _rows(S.manufacturer_counts(flights), "aircraft_manufacturer", "count") == {
        ("Airbus", 5), ("Boeing", 4), ("De", 1), ("Embraer", 1), ("N/A", 1)}
    assert _rows(S.model_counts(flights), "aircraft_model", "count") == {
        ("Airbus A320", 4), ("Boeing 737", 3), ("Airbus A350", 1), ("Boeing 777", 1), ("De Havilland Dash 8", 1),
        ("Embraer E190", 1), ("N/A", 1)}


def test_top_models_by_origin_country(flights):
    got = _rows(S.top_models_by_origin_country(flights), "origin_airport_country_code", "aircraft_model", "count",
                "rank")
    assert got == {
        ("FR", "Airbus A320", 2, 1), ("FR", "Airbus A350", 1, 2), ("FR", "Boeing 777", 1, 2),
        ("FR", "Embraer E190", 1, 2), ("AR", "Airbus A320", 2, 1), ("AR", "Boeing 737", 1, 2),
        ("AR", "De Havilland Dash 8", 1, 2), ("GB", "Boeing 737", 1, 1), ("US", "Boeing 737", 1, 1),
        ("N/A", "N/A", 1, 1)}


def test_destinations_and_airport_balance(flights):
    assert _rows(S.top_destination_by_continent(flights), "destination_airport_continent",
                 "destination_airport_name", "count") == {
        ("America", "Newark", 2), ("Asia", "Tokyo", 2), ("Europe", "London", 6), ("N", "N/A", 1)}
    assert _rows(S.airport_inout_difference(flights), "airport_name", "inbound_flights", "outbound_flights",
                 "flights_inout_difference") == {
        ("Paris", 1, 5, 4), ("N/A", 1, 1, 0), ("Newark", 2, 1, -1), ("London", 6, 1, -5)}
    assert _rows(S.greatest_airport_imbalance(flights), "airport_name", "inbound_flights", "outbound_flights",
                 "flights_inout_difference") == {("London", 6, 1, -5)}


def test_average_speed_skips_text(flights):
    assert _rows(S.avg_speed_by_continent(flights), "origin_airport_continent", "avg_ground_speed") == {
        ("America", 360.0), ("Europe", 440.0), ("N", 100.0)}


def test_stricter_variants(flights, spark):
    assert _rows(S.regional_airline_leaders(flights), "continent", "airline_icao", "count") == {
        ("America", "CCC", 1), ("Europe", "AAA", 2)}
    assert _rows(S.leading_manufacturer_active(flights), "aircraft_manufacturer", "count") == {("Boeing", 4)}
    assert _rows(S.top_model_by_origin_continent(flights), "origin_airport_continent", "aircraft_model",
                 "count") == {("America", "Airbus A320", 2), ("America", "Boeing 737", 2),
                              ("Europe", "Airbus A320", 2)}
    airlines = spark.createDataFrame(
        [("AAA", "A1", "AAA", "FR"), ("BBB", "B1", "BBB", "GB"), ("CCC", "C1", "CCC", "US")],
        "airline_icao string, airline_iata string, airline_name string, registration_country string",
    )
    assert _rows(S.top_models_by_registration_country(flights, airlines), "registration_country",
                 "aircraft_model", "count", "rank") == {
        ("FR", "Airbus A320", 2, 1), ("GB", "Boeing 737", 1, 1), ("GB", "Boeing 777", 1, 1),
        ("US", "Boeing 737", 1, 1), ("US", "De Havilland Dash 8", 1, 1)}
