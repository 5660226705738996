"""The current-state table of flights, merged poll by poll.

The table holds one row per flight_id: the latest sighting (greatest
``polled_at``, then ``snapshot_id``), first and last sighting, and the set of
polls that saw the flight.  Merging is order-free and idempotent — latest is a
maximum, the span a minimum and a maximum, the polls a set union — so merging
the same rows again, or in another order, gives the same table.

Each merge writes a new version folder ``v=<n>`` next to the previous ones and
never rewrites the version it reads.  Once a version is complete, its number is
added to the table ``finished``; readers take the newest one listed there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_LATEST = ["snapshot_id", "latitude", "longitude", "altitude", "ground_speed", "on_ground", "airline_icao"]

STATE_SCHEMA = T.StructType([
    T.StructField("flight_id", T.StringType()),
    T.StructField("latest", T.StructType([
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude", T.IntegerType()),
        T.StructField("ground_speed", T.IntegerType()),
        T.StructField("on_ground", T.IntegerType()),
        T.StructField("airline_icao", T.StringType()),
    ])),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("polls", T.ArrayType(T.LongType())),
])


def state_of(listing: DataFrame) -> DataFrame:
    """Listing rows as state rows: one per flight_id of the rows given."""
    return listing.groupBy("flight_id").agg(
        F.max(F.struct("polled_at", *_LATEST)).alias("latest"),
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
        F.array_sort(F.collect_set("snapshot_id")).alias("polls"),
    )


def merge_state(current: DataFrame, update: DataFrame) -> DataFrame:
    """Merge two state tables by flight_id (order-free and idempotent)."""
    both = current.select(*STATE_SCHEMA.fieldNames()).unionByName(update.select(*STATE_SCHEMA.fieldNames()))
    return both.groupBy("flight_id").agg(
        F.max("latest").alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("polls")))).alias("polls"),
    )


def read_state(spark: SparkSession, table_dir: str) -> tuple[DataFrame, int]:
    """The newest finished version of the state table and its number (0 and empty when none)."""
    try:
        newest = spark.read.schema("v long").parquet(f"{table_dir}/finished").agg(F.max("v")).first()[0]
    except AnalysisException:
        newest = None
    if newest is None:
        return spark.createDataFrame([], STATE_SCHEMA), 0
    return spark.read.schema(STATE_SCHEMA).parquet(f"{table_dir}/v={newest}"), newest


def merge_into(spark: SparkSession, table_dir: str, listing: DataFrame) -> DataFrame:
    """Merge listing rows into the state table at ``table_dir``, writing the next version."""
    current, version = read_state(spark, table_dir)
    merged = merge_state(current, state_of(listing))
    if version and merged.exceptAll(current).isEmpty():
        return current
    merged.write.mode("overwrite").parquet(f"{table_dir}/v={version + 1}")
    spark.range(version + 1, version + 2, numPartitions=1).toDF("v").write.mode("append").parquet(f"{table_dir}/finished")
    return read_state(spark, table_dir)[0]


def current_flight_state(state: DataFrame) -> DataFrame:
    """The state table in its published shape: latest sighting, span and number of sightings."""
    return state.select(
        "flight_id", *[F.col(f"latest.{c}").alias(c) for c in _LATEST],
        "first_seen", "last_seen", F.size("polls").cast("bigint").alias("sightings"),
    )
