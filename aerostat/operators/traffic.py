"""Where flights were and how many there were at a time: positions, peaks, congestion and movement totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.functions.duck import continent_sql, is_valid_reply_sql
from aerostat.functions.text import continent
from aerostat.operators.cleaning import CLEAN_FLIGHT_RECORDS_SQL
from aerostat.operators.listing import AIRPORT_DAILY_MOVEMENTS_SQL
from aerostat.operators.ranking import pick_per_group
from aerostat.operators.replies import FLIGHT_KEY, listed_flights, reply_outcomes
from aerostat.operators.temporal import asof_join, count_before, most_open_at_once


def reply_asof_position(listing: DataFrame, fetches: DataFrame) -> DataFrame:
    """Where each flight was last seen when a valid reply about it arrived, and how old that position was.

    The sighting may come from any poll: a reply that is hours late gets the
    position of a later poll than the one that asked for it.  Replies without
    an earlier sighting stay, with nulls.
    """
    replies = reply_outcomes(fetches).where("outcome = 'valid'").select("fetch_id", "flight_id", "fetched_at")
    columns = ["snapshot_id", "latitude", "longitude", "altitude"]
    found = asof_join(replies, listing, ["flight_id"], "fetched_at", "polled_at", ["snapshot_id"], columns)
    age = F.expr("(unix_micros(fetched_at) - unix_micros(asof.polled_at)) div 1000000")
    return found.select(
        "fetch_id", "flight_id", "fetched_at", F.col("asof.snapshot_id").alias("seen_snapshot_id"),
        "asof.latitude", "asof.longitude", "asof.altitude", age.alias("age_seconds"),
    )


def latest_record(flights: DataFrame, columns: list[str]) -> DataFrame:
    """Per flight, the given columns of its flights row from the latest poll, with that poll's ``snapshot_id``."""
    return pick_per_group(flights, ["flight_id"], [-F.col("snapshot_id")], ["snapshot_id", *columns])


def peak_airborne_by_airline(flights: DataFrame) -> DataFrame:
    """Per airline, the most flights in the air in the same second, and the first such second.

    A flight is in the air from its actual departure until just before its
    actual arrival, or the estimated one while it has none.
    """
    times = ["time_details_real_departure", "time_details_real_arrival", "time_details_estimated_arrival"]
    left, landed, expected = map(F.col, times)
    aloft = latest_record(flights, ["airline_icao", *times]).where(left > 0).select(
        "airline_icao", left.alias("left"), F.when(landed > 0, landed).otherwise(expected).alias("landed")
    )
    return most_open_at_once(aloft, ["airline_icao"], "left", "landed").withColumnRenamed("peak", "peak_flights")


def departure_congestion(flights: DataFrame, listing: DataFrame, seconds: int = 3600) -> DataFrame:
    """For every departure, how many other flights left the same airport in the hour before it."""
    latest = latest_record(flights, ["time_details_real_departure"]).where("time_details_real_departure > 0")
    known = listed_flights(listing, ["origin_airport_iata"]).where("origin_airport_iata IS NOT NULL AND origin_airport_iata <> 'N/A'")
    departures = latest.join(known, FLIGHT_KEY).select("flight_id", "origin_airport_iata", F.col("time_details_real_departure").alias("departure"))
    return count_before(departures, ["origin_airport_iata"], "departure", seconds, "departures_before")


def airport_movements_rollup(movements: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures and arrivals per airport, with subtotals per country and continent and a grand total.

    ``level`` names what a row sums up: 'airport', 'country' (within one
    continent), 'continent' or 'all'; columns finer than that are null.  Codes
    that ``airports`` doesn't know, and airports without a time zone, form
    groups of their own, which only ``level`` tells from subtotals.  Movements
    are summed per airport before the levels are formed.
    """
    per_airport = movements.where("airport_iata IS NOT NULL").groupBy("airport_iata").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
    )
    places = airports.select("airport_iata", "country_code", continent("timezone_name").alias("continent"))
    placed = per_airport.join(places, "airport_iata", "left")
    keys = ["continent", "country_code", "airport_iata"]
    summed = placed.groupingSets([keys, keys[:2], keys[:1], []], *keys).agg(
        F.grouping_id().alias("_left_out"), F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
    )
    level = F.element_at(F.create_map(*map(F.lit, (0, "airport", 1, "country", 3, "continent", 7, "all"))), F.col("_left_out").cast("int"))
    return summed.select(level.alias("level"), *keys, "departures", "arrivals")


# DuckDB statements of the same results, each by another method: a join over all
# earlier sightings, counting per start, a self-join, and one aggregation per level.
REPLY_ASOF_POSITION_SQL = f"""
WITH replies AS (
  SELECT DISTINCT fetch_id, flight_id, fetched_at FROM detail_fetches WHERE {is_valid_reply_sql()})
SELECT r.fetch_id, r.flight_id, r.fetched_at, l.snapshot_id AS seen_snapshot_id, l.latitude, l.longitude, l.altitude,
       (epoch_us(r.fetched_at) - epoch_us(l.polled_at)) // 1000000 AS age_seconds
FROM replies r LEFT JOIN flight_listing l ON l.flight_id = r.flight_id AND l.polled_at <= r.fetched_at
QUALIFY row_number() OVER (PARTITION BY r.fetch_id ORDER BY l.polled_at DESC NULLS LAST, l.snapshot_id DESC) = 1
"""

_LATEST = f"""
flights AS ({CLEAN_FLIGHT_RECORDS_SQL}),
latest AS (SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY snapshot_id DESC) = 1)
"""

PEAK_AIRBORNE_BY_AIRLINE_SQL = f"""
WITH {_LATEST},
aloft AS (
  SELECT * FROM (
    SELECT flight_id, airline_icao, time_details_real_departure AS dep,
           CASE WHEN time_details_real_arrival > 0 THEN time_details_real_arrival
                ELSE time_details_estimated_arrival END AS arr
    FROM latest) WHERE dep > 0 AND arr > dep),
counted AS (
  SELECT a.airline_icao, a.dep, count(DISTINCT b.flight_id) AS n
  FROM aloft a JOIN aloft b ON a.airline_icao = b.airline_icao AND b.dep <= a.dep AND a.dep < b.arr GROUP BY ALL)
SELECT airline_icao, max(n) AS peak_flights, arg_max(dep, (n, -dep)) AS peak_from FROM counted GROUP BY ALL
"""

DEPARTURE_CONGESTION_SQL = f"""
WITH {_LATEST},
departures AS (
  SELECT DISTINCT flight_id, l.origin_airport_iata, f.time_details_real_departure AS departure
  FROM latest f JOIN flight_listing l USING (snapshot_id, flight_id)
  WHERE f.time_details_real_departure > 0 AND l.origin_airport_iata <> 'N/A')
SELECT a.flight_id, a.origin_airport_iata, a.departure, count(b.flight_id) AS departures_before
FROM departures a LEFT JOIN departures b ON a.origin_airport_iata = b.origin_airport_iata
  AND a.flight_id <> b.flight_id AND b.departure BETWEEN a.departure - 3600 AND a.departure
GROUP BY ALL
"""

_PLACED = f"""
placed AS (
  SELECT m.*, a.country_code, {continent_sql("a.timezone_name")} AS continent
  FROM ({AIRPORT_DAILY_MOVEMENTS_SQL}) m LEFT JOIN airports a USING (airport_iata))
"""


def _level_sql(level: str, continent_column: str, country: str, airport: str) -> str:
    sums = "CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals"
    return (
        f"SELECT '{level}' AS level, {continent_column} AS continent, {country} AS country_code, {airport} AS airport_iata, {sums} "
        "FROM placed GROUP BY 1, 2, 3, 4"
    )


AIRPORT_MOVEMENTS_ROLLUP_SQL = f"WITH {_PLACED}\n" + "\nUNION ALL\n".join([
    _level_sql("airport", "continent", "country_code", "airport_iata"),
    _level_sql("country", "continent", "country_code", "NULL"),
    _level_sql("continent", "continent", "NULL", "NULL"),
    _level_sql("all", "NULL", "NULL", "NULL"),
])
