"""The per-poll analyses of the flights table.

Each function takes the flights table (see ``cleaning.clean_flight_records``)
and returns one lazy DataFrame keyed by ``snapshot_id`` and its own keys.
"Active" means ``on_ground == '0'``.  Counting happens before any ranking, so
every shuffle moves partial counts rather than flights, and a hot airline or
airport is absorbed by the map-side partial aggregation.

Two families live here: the analyses as the snapshot report has always
computed them (unknown values are ordinary groups), and the questions those
analyses were meant to answer, where unknown values ('', 'N/A', 'None') are
left out and ties are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.functions.duck import continent_sql as _c
from aerostat.functions.duck import haversine_sql as _hav
from aerostat.functions.duck import known_sql as _k
from aerostat.functions.geo import trail_length_km
from aerostat.functions.text import continent, is_known, manufacturer
from aerostat.operators.cleaning import CLEAN_FLIGHT_RECORDS_SQL as _FLIGHTS
from aerostat.operators.ranking import one_per_group, pick_per_group, top_n_with_ties, winners


def _active():
    return F.col("on_ground") == "0"

ROUTE_COLUMNS = (
    "snapshot_id", "flight_id", "airline_name", "aircraft_model", "origin_airport_name",
    "origin_airport_timezone_name", "destination_airport_name", "destination_airport_timezone_name",
    "on_ground", "ground_speed",
)


def busiest_airline(flights: DataFrame) -> DataFrame:
    """Per poll, the known airline with the most active flights (ties to the smallest code)."""
    counts = (
        flights.where(_active() & (F.col("airline_icao") != "N/A"))
        .groupBy("snapshot_id", "airline_icao")
        .count()
    )
    return one_per_group(counts, ["snapshot_id"], [F.col("count").desc(), F.col("airline_icao")])


def continent_pair_airline_counts(flights: DataFrame) -> DataFrame:
    """Per poll, active flights of known airlines by origin and destination continent and airline."""
    return (
        flights.where(_active() & (F.col("airline_icao") != "N/A"))
        .groupBy(
            "snapshot_id",
            continent("origin_airport_timezone_name").alias("origin_airport_continent"),
            continent("destination_airport_timezone_name").alias("destination_airport_continent"),
            "airline_icao",
        )
        .count()
    )


def with_route_distance(flights: DataFrame) -> DataFrame:
    """The flights table without its arrays, plus each flight's trail length as ``route_distance``.

    This is all the per-poll analyses read, so it is the projection worth
    caching when several of them run over the same flights.
    """
    keep = [c for c in flights.columns if not c.startswith(("trail_", "time_details_"))]
    return flights.select(*keep, trail_length_km("trail_lat", "trail_lng").alias("route_distance"))


def route_distances(flights: DataFrame) -> DataFrame:
    """Every active flight with the length of its recorded trail in km."""
    if "route_distance" not in flights.columns:
        flights = with_route_distance(flights)
    return flights.where(_active()).select(*ROUTE_COLUMNS, "route_distance")


def longest_route(routes: DataFrame) -> DataFrame:
    """Per poll, the active flight with the longest trail (ties to the smallest flight id)."""
    keep = [c for c in routes.columns if c != "snapshot_id"]
    picked = pick_per_group(routes, ["snapshot_id"], [-F.col("route_distance"), F.col("flight_id")], keep)
    return picked.select(*routes.columns)


def avg_route_distance_by_continent(routes: DataFrame) -> DataFrame:
    """Per poll and origin continent, the mean trail length, zero-length trails included."""
    return routes.groupBy(
        "snapshot_id", continent("origin_airport_timezone_name").alias("origin_airport_continent")
    ).agg(F.avg("route_distance").alias("avg_route_distance"))


def manufacturer_counts(flights: DataFrame) -> DataFrame:
    """Per poll, all flights counted by manufacturer (first word of the model)."""
    return flights.groupBy("snapshot_id", manufacturer("aircraft_model").alias("aircraft_manufacturer")).count()


def model_counts(flights: DataFrame) -> DataFrame:
    """Per poll, all flights counted by aircraft model text."""
    return flights.groupBy("snapshot_id", "aircraft_model").count()


def top_models_by_origin_country(flights: DataFrame, n: int = 3) -> DataFrame:
    """Per poll and origin country, models ranked 1..n by flights; tied models share a rank."""
    counts = flights.groupBy("snapshot_id", "origin_airport_country_code", "aircraft_model").count()
    return top_n_with_ties(counts, ["snapshot_id", "origin_airport_country_code"], [F.col("count").desc()], n)


def top_destination_by_continent(flights: DataFrame) -> DataFrame:
    """Per poll and destination continent, the destination name(s) with the most flights."""
    counts = flights.groupBy(
        "snapshot_id",
        continent("destination_airport_timezone_name").alias("destination_airport_continent"),
        "destination_airport_name",
    ).count()
    return top_n_with_ties(counts, ["snapshot_id", "destination_airport_continent"], [F.col("count").desc()], 1)


def _airport_flows(flights: DataFrame, known_only: bool) -> DataFrame:
    """Inbound and outbound flights per (snapshot_id, airport name) in one aggregation.

    Each flight is turned into an outbound row for its origin and an inbound
    row for its destination, so a single shuffle replaces two aggregations
    and a join.
    """
    sides = F.array(
        F.struct(F.col("origin_airport_name").alias("airport_name"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("destination_airport_name").alias("airport_name"), F.lit(1).alias("i"), F.lit(0).alias("o")),
    )
    rows = flights.select("snapshot_id", F.inline(sides))
    if known_only:
        rows = rows.where(is_known("airport_name"))
    return rows.groupBy("snapshot_id", "airport_name").agg(
        F.sum("i").cast("bigint").alias("inbound_flights"),
        F.sum("o").cast("bigint").alias("outbound_flights"),
    ).withColumn("flights_inout_difference", F.col("outbound_flights") - F.col("inbound_flights"))


def airport_inout_difference(flights: DataFrame) -> DataFrame:
    """Per poll, outbound minus inbound flights for airport names seen on both sides, largest first."""
    flows = _airport_flows(flights, known_only=False)
    both = flows.where((F.col("inbound_flights") > 0) & (F.col("outbound_flights") > 0))
    return both.orderBy("snapshot_id", F.desc("flights_inout_difference"), "airport_name")


def avg_speed_by_continent(flights: DataFrame) -> DataFrame:
    """Per poll and origin continent, mean ground speed of active flights.

    Speeds are text; ``try_cast`` skips non-numbers under any ANSI setting.
    """
    return flights.where(_active()).groupBy(
        "snapshot_id", continent("origin_airport_timezone_name").alias("origin_airport_continent")
    ).agg(F.avg(F.col("ground_speed").try_cast("double")).alias("avg_ground_speed"))


def regional_airline_leaders(flights: DataFrame) -> DataFrame:
    """Per poll and continent, the airline(s) with the most active flights inside that continent."""
    o = continent("origin_airport_timezone_name")
    d = continent("destination_airport_timezone_name")
    counts = (
        flights.where(
            _active()
            & is_known("airline_icao")
            & is_known("origin_airport_timezone_name")
            & is_known("destination_airport_timezone_name")
            & (o == d)
        )
        .groupBy("snapshot_id", o.alias("continent"), "airline_icao")
        .count()
    )
    return winners(counts, ["snapshot_id", "continent"], "count")


def leading_manufacturer_active(flights: DataFrame) -> DataFrame:
    """Per poll, the manufacturer(s) with the most active flights of a known model."""
    counts = (
        flights.where(_active() & is_known("aircraft_model"))
        .groupBy("snapshot_id", manufacturer("aircraft_model").alias("aircraft_manufacturer"))
        .count()
    )
    return winners(counts, ["snapshot_id"], "count")


def top_model_by_origin_continent(flights: DataFrame) -> DataFrame:
    """Per poll and origin continent, the most frequent known model(s), grounded flights included."""
    counts = (
        flights.where(is_known("aircraft_model") & is_known("origin_airport_timezone_name"))
        .groupBy(
            "snapshot_id", continent("origin_airport_timezone_name").alias("origin_airport_continent"), "aircraft_model"
        )
        .count()
    )
    return winners(counts, ["snapshot_id", "origin_airport_continent"], "count")


def top_models_by_registration_country(flights: DataFrame, airlines: DataFrame, n: int = 3) -> DataFrame:
    """Per poll and airline registration country, the top-n flown models, ties kept.

    ``airlines`` is a reference list; it is broadcast after a row-count
    check, and joined with a shuffle if it ever outgrows that.
    """
    countries = (
        airlines.where(F.col("registration_country").isNotNull()).select("airline_icao", "registration_country")
    )
    counts = (
        flights.where(_active() & is_known("aircraft_model"))
        .join(countries, "airline_icao")
        .groupBy("snapshot_id", "registration_country", "aircraft_model")
        .count()
    )
    return top_n_with_ties(counts, ["snapshot_id", "registration_country"], [F.col("count").desc()], n)


def greatest_airport_imbalance(flights: DataFrame) -> DataFrame:
    """Per poll, the known airport(s) with the largest |outbound - inbound|, of either sign."""
    flows = _airport_flows(flights, known_only=True).withColumn("_abs", F.abs("flights_inout_difference"))
    return winners(flows, ["snapshot_id"], "_abs").drop("_abs")


# DuckDB statements of the analyses over the landed tables; tests compare them
# with the DataFrame operators.

_W = f"WITH flights AS ({_FLIGHTS})\n"
_ACTIVE = "on_ground = '0'"

BUSIEST_AIRLINE_SQL = _W + f"""
SELECT snapshot_id, airline_icao, count FROM (
  SELECT snapshot_id, airline_icao, count(*) AS count FROM flights
  WHERE {_ACTIVE} AND airline_icao <> 'N/A' GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY count DESC, airline_icao) = 1
"""

CONTINENT_PAIR_AIRLINE_COUNTS_SQL = _W + f"""
SELECT snapshot_id, {_c('origin_airport_timezone_name')} AS origin_airport_continent,
       {_c('destination_airport_timezone_name')} AS destination_airport_continent, airline_icao, count(*) AS count
FROM flights WHERE {_ACTIVE} AND airline_icao <> 'N/A' GROUP BY ALL
"""

_TRAIL_KM = """
  SELECT snapshot_id, flight_id, sum(CASE WHEN plat IS NULL THEN 0 ELSE {hav} END) AS km FROM (
    SELECT snapshot_id, flight_id, lat, lng,
           lag(lat) OVER (PARTITION BY snapshot_id, flight_id ORDER BY i) AS plat,
           lag(lng) OVER (PARTITION BY snapshot_id, flight_id ORDER BY i) AS plng
    FROM (SELECT snapshot_id, flight_id, unnest(trail_lat) AS lat, unnest(trail_lng) AS lng,
                 unnest(range(len(trail_lat))) AS i FROM flights
          WHERE len(trail_lat) = len(trail_lng))
    WHERE lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng))
  GROUP BY ALL
""".format(hav=_hav("plat", "plng", "lat", "lng"))

ROUTE_DISTANCES_SQL = _W + f""", km AS ({_TRAIL_KM})
SELECT f.snapshot_id, f.flight_id, airline_name, aircraft_model, origin_airport_name, origin_airport_timezone_name,
       destination_airport_name, destination_airport_timezone_name, on_ground, ground_speed,
       coalesce(km.km, 0.0) AS route_distance
FROM flights f LEFT JOIN km USING (snapshot_id, flight_id) WHERE {_ACTIVE}
"""

LONGEST_ROUTE_SQL = f"""
SELECT * FROM ({ROUTE_DISTANCES_SQL})
QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY route_distance DESC, flight_id) = 1
"""

AVG_ROUTE_DISTANCE_BY_CONTINENT_SQL = f"""
SELECT snapshot_id, {_c('origin_airport_timezone_name')} AS origin_airport_continent,
       avg(route_distance) AS avg_route_distance
FROM ({ROUTE_DISTANCES_SQL}) GROUP BY ALL
"""

MANUFACTURER_COUNTS_SQL = _W + """
SELECT snapshot_id, split_part(aircraft_model, ' ', 1) AS aircraft_manufacturer, count(*) AS count
FROM flights GROUP BY ALL
"""

MODEL_COUNTS_SQL = _W + "SELECT snapshot_id, aircraft_model, count(*) AS count FROM flights GROUP BY ALL"

TOP_MODELS_BY_ORIGIN_COUNTRY_SQL = _W + """
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY snapshot_id, origin_airport_country_code ORDER BY count DESC) AS INT)
         AS rank
  FROM (SELECT snapshot_id, origin_airport_country_code, aircraft_model, count(*) AS count FROM flights GROUP BY ALL))
WHERE rank <= 3
"""

TOP_DESTINATION_BY_CONTINENT_SQL = _W + f"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY snapshot_id, destination_airport_continent ORDER BY count DESC) AS INT)
         AS rank
  FROM (SELECT snapshot_id, {_c('destination_airport_timezone_name')} AS destination_airport_continent,
               destination_airport_name, count(*) AS count FROM flights GROUP BY ALL))
WHERE rank = 1
"""

AIRPORT_INOUT_DIFFERENCE_SQL = _W + """
, i AS (SELECT snapshot_id, destination_airport_name AS airport_name, count(*) AS inbound_flights
        FROM flights GROUP BY ALL),
  o AS (SELECT snapshot_id, origin_airport_name AS airport_name, count(*) AS outbound_flights
        FROM flights GROUP BY ALL)
SELECT snapshot_id, airport_name, inbound_flights, outbound_flights,
       outbound_flights - inbound_flights AS flights_inout_difference
FROM i JOIN o USING (snapshot_id, airport_name)
"""

AVG_SPEED_BY_CONTINENT_SQL = _W + f"""
SELECT snapshot_id, {_c('origin_airport_timezone_name')} AS origin_airport_continent,
       avg(TRY_CAST(ground_speed AS DOUBLE)) AS avg_ground_speed
FROM flights WHERE {_ACTIVE} GROUP BY ALL
"""

REGIONAL_AIRLINE_LEADERS_SQL = _W + f"""
SELECT snapshot_id, continent, airline_icao, count FROM (
  SELECT snapshot_id, {_c('origin_airport_timezone_name')} AS continent, airline_icao, count(*) AS count
  FROM flights
  WHERE {_ACTIVE} AND {_k('airline_icao')} AND {_k('origin_airport_timezone_name')}
    AND {_k('destination_airport_timezone_name')}
    AND {_c('origin_airport_timezone_name')} = {_c('destination_airport_timezone_name')}
  GROUP BY ALL)
QUALIFY rank() OVER (PARTITION BY snapshot_id, continent ORDER BY count DESC) = 1
"""

LEADING_MANUFACTURER_ACTIVE_SQL = _W + f"""
SELECT snapshot_id, aircraft_manufacturer, count FROM (
  SELECT snapshot_id, split_part(aircraft_model, ' ', 1) AS aircraft_manufacturer, count(*) AS count
  FROM flights WHERE {_ACTIVE} AND {_k('aircraft_model')} GROUP BY ALL)
QUALIFY rank() OVER (PARTITION BY snapshot_id ORDER BY count DESC) = 1
"""

TOP_MODEL_BY_ORIGIN_CONTINENT_SQL = _W + f"""
SELECT snapshot_id, origin_airport_continent, aircraft_model, count FROM (
  SELECT snapshot_id, {_c('origin_airport_timezone_name')} AS origin_airport_continent, aircraft_model,
         count(*) AS count
  FROM flights WHERE {_k('aircraft_model')} AND {_k('origin_airport_timezone_name')} GROUP BY ALL)
QUALIFY rank() OVER (PARTITION BY snapshot_id, origin_airport_continent ORDER BY count DESC) = 1
"""

TOP_MODELS_BY_REGISTRATION_COUNTRY_SQL = _W + f"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY snapshot_id, registration_country ORDER BY count DESC) AS INT) AS rank
  FROM (SELECT snapshot_id, a.registration_country, aircraft_model, count(*) AS count
        FROM flights f JOIN airlines a ON f.airline_icao = a.airline_icao
        WHERE {_ACTIVE} AND {_k('aircraft_model')} AND a.registration_country IS NOT NULL GROUP BY ALL))
WHERE rank <= 3
"""

GREATEST_AIRPORT_IMBALANCE_SQL = _W + f"""
, sides AS (
  SELECT snapshot_id, origin_airport_name AS airport_name, 0 AS i, 1 AS o FROM flights
  WHERE {_k('origin_airport_name')}
  UNION ALL
  SELECT snapshot_id, destination_airport_name, 1, 0 FROM flights WHERE {_k('destination_airport_name')})
SELECT snapshot_id, airport_name, inbound_flights, outbound_flights, flights_inout_difference FROM (
  SELECT snapshot_id, airport_name, CAST(sum(i) AS BIGINT) AS inbound_flights,
         CAST(sum(o) AS BIGINT) AS outbound_flights, CAST(sum(o) - sum(i) AS BIGINT) AS flights_inout_difference
  FROM sides GROUP BY ALL)
QUALIFY rank() OVER (PARTITION BY snapshot_id ORDER BY abs(flights_inout_difference) DESC) = 1
"""
