"""The analysts' table: one reconciled row per flight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.functions.time import utc_day
from aerostat.operators.aircraft import known
from aerostat.operators.cleaning import CLEAN_FLIGHT_RECORDS_SQL
from aerostat.operators.tracks import MERGE_FLIGHT_TRACKS_SQL
from aerostat.operators.traffic import latest_record

LISTED = ["airline_icao", "registration", "aircraft_code", "origin_airport_iata", "destination_airport_iata"]
TIMES = ["scheduled_departure", "real_departure", "real_arrival"]
COLUMNS = [
    "flight_id", "first_day", "airline_icao", "airline_name", "registration", "aircraft_code", "origin_airport_iata", "origin_country",
    "destination_airport_iata", "destination_country", *TIMES, "km_flown",
]


def flight_facts(listing: DataFrame, flights: DataFrame, tracks: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per listed flight: its latest known codes, their names, its times and the distance it flew.

    Each code comes from the latest sighting that knows it, so a poll that
    lost one doesn't blank it.  Names and countries come from exactly equal
    codes of the reference lists; times from the flight's latest reply.
    """
    when = F.struct("polled_at", "snapshot_id")
    seen = listing.groupBy("flight_id").agg(
        utc_day(F.min("polled_at")).alias("first_day"),
        # Sightings without the code have no rank and never win.
        *[F.max_by(c, F.when(F.expr(known(c)), when)).alias(c) for c in LISTED],
    )
    latest = latest_record(flights, [f"time_details_{t}" for t in TIMES])
    times = latest.select("flight_id", *[F.when(F.col(f"time_details_{t}") > 0, F.col(f"time_details_{t}")).alias(t) for t in TIMES])
    flown = tracks.groupBy("flight_id").agg(F.max("km_flown").alias("km_flown"))
    facts = seen.join(times, "flight_id", "left").join(flown, "flight_id", "left")
    facts = facts.join(airlines.select("airline_icao", "airline_name"), "airline_icao", "left")
    for side in ("origin", "destination"):
        places = airports.select(F.col("airport_iata").alias(f"{side}_airport_iata"), F.col("country_code").alias(f"{side}_country"))
        facts = facts.join(places, f"{side}_airport_iata", "left")
    return facts.select(*COLUMNS)


def _last_known(column: str) -> str:
    return f"arg_max({column}, (polled_at, snapshot_id)) FILTER (WHERE {column} <> 'N/A') AS {column}"


# DuckDB statement of the flight table.
PUBLISH_FLIGHT_FACTS_SQL = f"""
WITH tracks AS ({MERGE_FLIGHT_TRACKS_SQL}),
cleaned AS ({CLEAN_FLIGHT_RECORDS_SQL}),
times AS (SELECT * FROM cleaned QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY snapshot_id DESC) = 1),
seen AS (
  SELECT flight_id, CAST(min(polled_at) AT TIME ZONE 'UTC' AS DATE) AS first_day, {", ".join(map(_last_known, LISTED))}
  FROM flight_listing GROUP BY flight_id)
SELECT s.flight_id, first_day, s.airline_icao, a.airline_name, registration, aircraft_code, origin_airport_iata, o.country_code AS origin_country,
       destination_airport_iata, d.country_code AS destination_country,
       {", ".join(f"CASE WHEN time_details_{t} > 0 THEN time_details_{t} END AS {t}" for t in TIMES)},
       (SELECT max(km_flown) FROM tracks t WHERE t.flight_id = s.flight_id) AS km_flown
FROM seen s LEFT JOIN times USING (flight_id) LEFT JOIN airlines a ON a.airline_icao = s.airline_icao
LEFT JOIN airports o ON o.airport_iata = origin_airport_iata LEFT JOIN airports d ON d.airport_iata = destination_airport_iata
"""
