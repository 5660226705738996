"""Tables for other teams: tracks, flights, the aircraft register, the airline list and the archives.

Each function writes its table to a folder and returns it as written.  Running
it again replaces what it wrote, so nothing is doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.functions.time import utc_day
from aerostat.operators import aircraft, cleaning, flight_facts, origins, reference_lists, tracks
from aerostat.operators.replies import FLIGHT_KEY
from aerostat.sources import read_airlines, read_airports, read_fetches, read_listing

#: Files that a day's archive is dealt into; each is made by one task.
FILES_A_DAY = 16


def _written(df: DataFrame, path: str, day: str | None = None) -> DataFrame:
    """Writes ``df`` over what is at ``path``, in one folder for each value of ``day``, and reads it back."""
    writer = df.write.mode("overwrite")
    (writer.partitionBy(day) if day else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_tracks(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The merged track of every flight."""
    flights = cleaning.clean_flight_records(read_listing(spark, folder), read_fetches(spark, folder))
    return _written(tracks.merge_flight_tracks(flights), f"{out_dir}/tracks")


def _write_flights(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The cleaned flights, written once for all tables that are made from them."""
    return _written(cleaning.clean_flight_records(read_listing(spark, folder), read_fetches(spark, folder)), f"{out_dir}/flights")


def _write_facts(spark: SparkSession, folder: str, out_dir: str, flights: DataFrame, flown: DataFrame) -> DataFrame:
    facts = flight_facts.flight_facts(read_listing(spark, folder), flights, flown, read_airlines(spark, folder), read_airports(spark, folder))
    return _written(facts.hint("rebalance", "first_day"), f"{out_dir}/flight_facts", "first_day")


def write_flight_facts(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """One row per flight, in a folder for each day on which flights were first seen.

    The cleaned flights are written once and feed both the tracks and the times.
    """
    flights = _write_flights(spark, folder, out_dir)
    return _write_facts(spark, folder, out_dir, flights, tracks.merge_flight_tracks(flights))


def write_inferred_origins(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The departure airport of every flight with a track, also where the listing doesn't know it.

    The flight table and the guesses read the same written tracks.
    """
    flights = _write_flights(spark, folder, out_dir)
    flown = _written(tracks.merge_flight_tracks(flights), f"{out_dir}/tracks")
    facts = _write_facts(spark, folder, out_dir, flights, flown)
    return _written(origins.infer_origins(facts, flown, read_airports(spark, folder)), f"{out_dir}/origins")


def write_aircraft_register(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Who flew each aircraft as which type, period by period."""
    return _written(aircraft.aircraft_register_history(read_listing(spark, folder)), f"{out_dir}/register")


def write_airlines(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The completed airline list."""
    completed = reference_lists.complete_airlines(read_airlines(spark, folder), read_listing(spark, folder), read_fetches(spark, folder))
    return _written(completed, f"{out_dir}/airlines")


def write_aircraft_summaries(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """One sketch of the aircraft per airline and day."""
    return _written(aircraft.daily_aircraft_summaries(read_listing(spark, folder)), f"{out_dir}/aircraft_summaries")


def _archive(table: DataFrame, time: str, key: list[str], name: str, path: str) -> DataFrame:
    """Writes ``table`` by UTC day without copies; rows ``table_name, day, landed_rows, archived_rows``.

    Rows are dealt by day and part of the key, which both brings copies
    together and puts each file into one task: they move only once.
    """
    dated = table.withColumn("day", utc_day(time))
    part = F.pmod(F.xxhash64(*key), F.lit(FILES_A_DAY)).alias("_part")
    single = dated.select("*", part).repartition("day", "_part").dropDuplicates(["day", "_part", *key]).drop("_part")
    # Only days that have rows are replaced; other days of the archive stay.
    single.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    archived = table.sparkSession.read.schema(single.schema).parquet(path).groupBy("day").agg(F.count("*").alias("archived_rows"))
    landed = dated.groupBy("day").agg(F.count("*").alias("landed_rows"))
    return landed.join(archived, "day", "left").select(F.lit(name).alias("table_name"), "day", "landed_rows", F.coalesce("archived_rows", F.lit(0)).alias("archived_rows"))


def write_archives(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The landed listing and replies rewritten by day without copies; returns how many rows each day had and has."""
    listing = _archive(read_listing(spark, folder), "polled_at", FLIGHT_KEY, "flight_listing", f"{out_dir}/flight_listing")
    return listing.union(_archive(read_fetches(spark, folder), "fetched_at", ["fetch_id"], "detail_fetches", f"{out_dir}/detail_fetches"))


# DuckDB statement of the archives' row counts.
ARCHIVE_LANDED_TABLES_SQL = """
SELECT 'flight_listing' AS table_name, CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS landed_rows,
       count(DISTINCT (snapshot_id, flight_id)) AS archived_rows
FROM flight_listing GROUP BY ALL
UNION ALL
SELECT 'detail_fetches', CAST(fetched_at AT TIME ZONE 'UTC' AS DATE), count(*), count(DISTINCT fetch_id) FROM detail_fetches GROUP BY ALL
"""
