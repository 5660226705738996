"""Declared schemas and readers for the landed tables.

Every table is read with an explicit schema so that a column that is missing
from a file, or typed differently, fails loudly instead of being inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SNAPSHOTS_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("feed", T.StringType()),
    T.StructField("bounds", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("listed_count", T.IntegerType()),
])

LISTING_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("flight_id", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("registration", T.StringType()),
    T.StructField("airline_icao", T.StringType()),
    T.StructField("aircraft_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("heading", T.IntegerType()),
    T.StructField("ground_speed", T.IntegerType()),
    T.StructField("vertical_speed", T.IntegerType()),
    T.StructField("squawk", T.StringType()),
    T.StructField("on_ground", T.IntegerType()),
    T.StructField("origin_airport_iata", T.StringType()),
    T.StructField("destination_airport_iata", T.StringType()),
])

FETCHES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("flight_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

RECORDED_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("flight_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

AIRPORTS_SCHEMA = T.StructType([
    T.StructField("airport_iata", T.StringType()),
    T.StructField("airport_icao", T.StringType()),
    T.StructField("airport_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("timezone_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("altitude_ft", T.IntegerType()),
])

AIRLINES_SCHEMA = T.StructType([
    T.StructField("airline_icao", T.StringType()),
    T.StructField("airline_iata", T.StringType()),
    T.StructField("airline_name", T.StringType()),
    T.StructField("registration_country", T.StringType()),
])

SCHEMAS = {
    "snapshots": SNAPSHOTS_SCHEMA,
    "flight_listing": LISTING_SCHEMA,
    "detail_fetches": FETCHES_SCHEMA,
    "recorded_replies": RECORDED_SCHEMA,
    "airports": AIRPORTS_SCHEMA,
    "airlines": AIRLINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshots")


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_listing")


def read_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "detail_fetches")


def read_airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airports")


def read_airlines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airlines")
