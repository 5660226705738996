"""Checks of reply data against the reference lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostat.operators.cleaning import CLEAN_FLIGHT_RECORDS_SQL


def normalised_name(c: Column) -> Column:
    """A name with surrounding white space (any Unicode space) removed, in lower case."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def airline_name_mismatch(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Airline codes whose name in the replies disagrees with the airline reference list.

    Names are compared after trimming white space and ignoring case; a reply
    name of 'None' or 'N/A' always disagrees.  ``airlines`` is a reference
    list joined by exact code (broadcast after a row-count check).
    """
    ref = (airlines.select("airline_icao", F.col("airline_name").alias("reference_name")))
    rows = flights.select("airline_icao", "flight_id", F.col("airline_name").alias("reply_name")).join(
        ref, "airline_icao"
    )
    disagree = F.col("reply_name").isin("None", "N/A") | (
        normalised_name(F.col("reply_name")) != normalised_name(F.col("reference_name"))
    )
    return (
        rows.where(disagree)
        .groupBy("airline_icao", "reply_name", "reference_name")
        .agg(F.countDistinct("flight_id").alias("flights"))
    )


# DuckDB statement of the airline name check over the flights statement.
AIRLINE_NAME_MISMATCH_SQL = f"""
WITH flights AS ({CLEAN_FLIGHT_RECORDS_SQL})
SELECT f.airline_icao, f.airline_name AS reply_name, a.airline_name AS reference_name,
       count(DISTINCT flight_id) AS flights
FROM flights f JOIN airlines a ON f.airline_icao = a.airline_icao
WHERE f.airline_name IN ('None', 'N/A')
   OR lower(regexp_replace(f.airline_name, '^\\s+|\\s+$', '', 'g'))
      <> lower(regexp_replace(a.airline_name, '^\\s+|\\s+$', '', 'g'))
GROUP BY ALL
"""
