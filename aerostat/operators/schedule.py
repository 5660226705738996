"""Schedule analyses from the time details of the flights table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.functions.duck import known_sql
from aerostat.functions.text import continent, is_known
from aerostat.operators.cleaning import CLEAN_FLIGHT_RECORDS_SQL
from aerostat.functions.time import local_hour, utc_hour_start
from aerostat.operators.ranking import pick_per_group


def latest_per_flight(flights: DataFrame, columns: list[str]) -> DataFrame:
    """Per flight_id, the flights row of its greatest snapshot_id (``columns`` kept)."""
    keep = [c for c in columns if c not in ("flight_id",)]
    return pick_per_group(flights, ["flight_id"], [-F.col("snapshot_id")], keep)


def departure_delays(flights: DataFrame) -> DataFrame:
    """Flights with both departure times, their airline and delay in seconds."""
    latest = latest_per_flight(
        flights,
        ["snapshot_id", "airline_icao", "origin_airport_name", "aircraft_model",
         "time_details_real_departure", "time_details_scheduled_departure"],
    )
    return latest.where(
        (F.col("time_details_real_departure") > 0) & (F.col("time_details_scheduled_departure") > 0)
    ).withColumn("delay_seconds", F.col("time_details_real_departure") - F.col("time_details_scheduled_departure"))


def departure_delay_by_airline(flights: DataFrame) -> DataFrame:
    """Per airline: flights with known departure times, mean and greatest delay in minutes."""
    return departure_delays(flights).groupBy("airline_icao").agg(
        F.count("*").alias("flights"),
        (F.avg("delay_seconds") / 60).alias("avg_delay_minutes"),
        (F.max("delay_seconds") / 60).alias("max_delay_minutes"),
    )


def on_time_departure_share(flights: DataFrame, grace_seconds: int = 900) -> DataFrame:
    """Per airline: share of flights leaving at most ``grace_seconds`` after schedule."""
    return departure_delays(flights).groupBy("airline_icao").agg(
        F.count("*").alias("flights"),
        F.count(F.when(F.col("delay_seconds") <= grace_seconds, True)).alias("on_time"),
    ).withColumn("on_time_share", F.col("on_time") / F.col("flights"))


def zone_names(spark: SparkSession) -> DataFrame:
    """All zone ids that the JVM, which converts the times, knows; one per row."""
    names = sorted(spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    return spark.createDataFrame([(z,) for z in names], "zone string")


def scheduled_departures_local_hour(flights: DataFrame) -> DataFrame:
    """Departures counted by local clock hour at the origin airport's time zone.

    Zone names are matched exactly against the time-zone database (a fixed
    list of a few hundred names, broadcast) before any conversion, so an
    unknown name is dropped instead of failing the job.
    """
    spark = flights.sparkSession
    latest = latest_per_flight(
        flights, ["snapshot_id", "origin_airport_timezone_name", "time_details_scheduled_departure"]
    ).where(F.col("time_details_scheduled_departure") > 0)
    zones = F.broadcast(zone_names(spark))
    known = latest.join(zones, latest["origin_airport_timezone_name"] == zones["zone"], "left_semi")
    return known.groupBy(
        "origin_airport_timezone_name",
        local_hour("time_details_scheduled_departure", "origin_airport_timezone_name").alias("local_hour"),
    ).agg(F.count("*").alias("flights"))


def hourly_active_by_continent(flights: DataFrame, listing: DataFrame) -> DataFrame:
    """Distinct airborne flights per UTC hour and origin continent."""
    polled = listing.select("snapshot_id", "flight_id", "polled_at").dropDuplicates(["snapshot_id", "flight_id"])
    rows = flights.where(F.col("on_ground") == "0").join(polled, ["snapshot_id", "flight_id"])
    return rows.groupBy(
        utc_hour_start("polled_at").alias("hour_start"),
        continent("origin_airport_timezone_name").alias("origin_airport_continent"),
    ).agg(F.countDistinct("flight_id").alias("flights"))


def airline_market_share_by_continent(flights: DataFrame) -> DataFrame:
    """Per origin continent, each known airline's share of the week's distinct airborne flights."""
    kept = flights.where(
        (F.col("on_ground") == "0") & is_known("airline_icao") & is_known("origin_airport_timezone_name")
    )
    latest = latest_per_flight(kept, ["snapshot_id", "airline_icao", "origin_airport_timezone_name"])
    counts = latest.groupBy(
        continent("origin_airport_timezone_name").alias("continent"), "airline_icao"
    ).agg(F.count("*").alias("flights"))
    totals = counts.groupBy("continent").agg(F.sum("flights").alias("_total"))
    return counts.join(totals, "continent").select(
        "continent", "airline_icao", "flights", (F.col("flights") / F.col("_total")).alias("share")
    )


# DuckDB statements of the schedule analyses over the flights statement.
_FLIGHTS = f"WITH flights AS ({CLEAN_FLIGHT_RECORDS_SQL})"
_LATEST = "(SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY snapshot_id DESC) = 1)"
_DELAYS = f"""
  SELECT airline_icao, time_details_real_departure - time_details_scheduled_departure AS d FROM {_LATEST}
  WHERE time_details_real_departure > 0 AND time_details_scheduled_departure > 0
"""

DEPARTURE_DELAY_BY_AIRLINE_SQL = f"""{_FLIGHTS}
SELECT airline_icao, count(*) AS flights, avg(d) / 60 AS avg_delay_minutes, max(d) / 60 AS max_delay_minutes
FROM ({_DELAYS}) GROUP BY ALL
"""

ON_TIME_DEPARTURE_SHARE_SQL = f"""{_FLIGHTS}
SELECT airline_icao, count(*) AS flights, count(*) FILTER (WHERE d <= 900) AS on_time,
       count(*) FILTER (WHERE d <= 900) / count(*) AS on_time_share
FROM ({_DELAYS}) GROUP BY ALL
"""

SCHEDULED_DEPARTURES_LOCAL_HOUR_SQL = f"""{_FLIGHTS}
SELECT origin_airport_timezone_name,
       CAST(hour(timezone(origin_airport_timezone_name, to_timestamp(time_details_scheduled_departure))) AS INT)
       AS local_hour, count(*) AS flights
FROM {_LATEST}
WHERE time_details_scheduled_departure > 0
  AND origin_airport_timezone_name IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%')
GROUP BY ALL
"""

HOURLY_ACTIVE_BY_CONTINENT_SQL = f"""{_FLIGHTS},
     l AS (SELECT DISTINCT ON (snapshot_id, flight_id) snapshot_id, flight_id, polled_at FROM flight_listing)
SELECT date_trunc('hour', timezone('UTC', polled_at)) AS hour_start,
       split_part(origin_airport_timezone_name, '/', 1) AS origin_airport_continent, count(DISTINCT flight_id) AS flights
FROM flights JOIN l USING (snapshot_id, flight_id) WHERE on_ground = '0' GROUP BY ALL
"""

AIRLINE_MARKET_SHARE_BY_CONTINENT_SQL = f"""{_FLIGHTS},
     k AS (SELECT * FROM flights
           WHERE on_ground = '0' AND {known_sql('airline_icao')} AND {known_sql('origin_airport_timezone_name')}
           QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY snapshot_id DESC) = 1),
     c AS (SELECT split_part(origin_airport_timezone_name, '/', 1) AS continent, airline_icao, count(*) AS flights
           FROM k GROUP BY ALL)
SELECT continent, airline_icao, flights, flights / sum(flights) OVER (PARTITION BY continent) AS share FROM c
"""
