"""Completing the airline reference list from what flies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.operators.cleaning import CLEAN_FLIGHT_RECORDS_SQL, clean_flight_records
from aerostat.operators.ranking import pick_per_group

AIRLINE_COLUMNS = ["airline_icao", "airline_iata", "airline_name", "registration_country"]


def complete_airlines(airlines: DataFrame, listing: DataFrame, fetches: DataFrame) -> DataFrame:
    """``airlines`` with a row for every airline code that flies but is missing, and the ``source`` of each row.

    Codes are compared exactly.  A missing airline gets the name that the
    replies give for most of its flights, the first in binary order on a tie,
    or none if no reply names it.  Completing the result again adds nothing.
    Only listing rows of missing codes are matched with replies.
    """
    flying = listing.where("airline_icao <> 'N/A'")
    missing = flying.select("airline_icao").distinct().join(airlines, "airline_icao", "left_anti")
    flights = clean_flight_records(flying.join(missing, "airline_icao", "left_semi"), fetches)
    named = flights.where(~F.col("airline_name").isin("None", "N/A", "")).groupBy("airline_icao", "airline_name")
    names = pick_per_group(
        named.agg(F.countDistinct("flight_id").alias("flights")), ["airline_icao"], [-F.col("flights"), F.col("airline_name")], ["airline_name"]
    )
    nothing = F.lit(None).cast("string")
    added = missing.join(names, "airline_icao", "left").select(
        "airline_icao", nothing.alias("airline_iata"), "airline_name", nothing.alias("registration_country"), F.lit("replies").alias("source")
    )
    return airlines.select(*AIRLINE_COLUMNS, F.lit("reference").alias("source")).union(added)


# DuckDB statement of the completed list.
REFRESH_AIRLINE_REFERENCE_SQL = f"""
WITH flights AS ({CLEAN_FLIGHT_RECORDS_SQL}),
names AS (
  SELECT airline_icao, airline_name FROM flights WHERE airline_name NOT IN ('None', 'N/A', '') GROUP BY airline_icao, airline_name
  QUALIFY row_number() OVER (PARTITION BY airline_icao ORDER BY count(DISTINCT flight_id) DESC, airline_name) = 1)
SELECT airline_icao, airline_iata, airline_name, registration_country, 'reference' AS source FROM airlines
UNION ALL
SELECT airline_icao, NULL, airline_name, NULL, 'replies'
FROM (SELECT DISTINCT airline_icao FROM flight_listing WHERE airline_icao <> 'N/A' AND airline_icao NOT IN (SELECT airline_icao FROM airlines))
LEFT JOIN names USING (airline_icao)
"""
