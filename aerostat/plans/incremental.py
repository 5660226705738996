"""Loading the flights table poll by poll, resumable and idempotent.

The table lives in ``table_dir/flights`` partitioned by ``snapshot_id``.  A
poll is committed when its partition has been written and a marker row for it
has been added to ``table_dir/commits``; the marker records how many listing
keys and replies the poll's rows were built from, and a fingerprint of the
reply ids.

A run loads every poll that is not committed yet, plus every committed poll
that has since gained listing rows or replies (a late reply can become the
chosen one).  One pass over the landed tables cleans all of them; their
partitions are overwritten (dynamic partition overwrite) and only then are the
markers written.  A run on unchanged input writes nothing.  ``max_polls``
bounds a run, and with it what is done again after a stop: the earliest polls
by ``started_at`` go first.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from aerostat.operators import cleaning
from aerostat.operators.replies import FLIGHT_KEY
from aerostat.session import require_checkpoint_dir
from aerostat.sources import read_fetches, read_listing, read_snapshots

COMMIT_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("listed_keys", T.LongType()),
    T.StructField("replies", T.LongType()),
    T.StructField("reply_fingerprint", T.DecimalType(38, 0)),
    T.StructField("run_group", T.StringType()),
])

# Columns returned by the loader (the table itself keeps every flights column).
LOADED_COLUMNS = [
    "snapshot_id", "flight_id", "fetch_id", "on_ground", "ground_speed", "airline_icao", "aircraft_model",
    "origin_airport_name", "destination_airport_name",
]


_LOADED_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c in ("snapshot_id", "fetch_id") else T.StringType()) for c in LOADED_COLUMNS
])


def _commits(spark: SparkSession, table_dir: str) -> DataFrame:
    try:
        raw = spark.read.schema(COMMIT_SCHEMA).parquet(f"{table_dir}/commits")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)
    # A poll committed more than once keeps its latest marker.
    latest = raw.groupBy("snapshot_id").agg(F.max("run_group").alias("run_group"))
    return raw.join(latest, ["snapshot_id", "run_group"])


def poll_state(listing: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per poll: distinct listing keys, distinct replies and a fingerprint of the reply ids.

    The fingerprint is the sum of 64-bit hashes of the poll's distinct reply
    ids, so the marker stays one small row however many replies a poll has,
    and any added reply changes it.
    """
    keys = listing.select(*FLIGHT_KEY).distinct().groupBy("snapshot_id").agg(F.count("*").alias("listed_keys"))
    replies = fetches.select("snapshot_id", "fetch_id").distinct().groupBy("snapshot_id").agg(
        F.count("*").alias("replies"),
        F.sum(F.xxhash64("fetch_id").cast("decimal(38,0)")).alias("reply_fingerprint"),
    )
    return keys.join(replies, "snapshot_id", "left").select(
        "snapshot_id", "listed_keys", F.coalesce("replies", F.lit(0)).alias("replies"),
        F.coalesce("reply_fingerprint", F.lit(0).cast("decimal(38,0)")).alias("reply_fingerprint"),
    )


def pending_polls(spark: SparkSession, folder: str, table_dir: str) -> DataFrame:
    """Polls to (re)load, with their :func:`poll_state` and ``started_at`` (null if absent from snapshots)."""
    state = poll_state(read_listing(spark, folder), read_fetches(spark, folder))
    done = _commits(spark, table_dir).select(
        "snapshot_id", F.col("listed_keys").alias("_k"), F.col("replies").alias("_n"),
        F.col("reply_fingerprint").alias("_f"),
    )
    stale = state.join(done, "snapshot_id", "left").where(
        F.col("_k").isNull()
        | (F.col("_k") != F.col("listed_keys"))
        | (F.col("_n") != F.col("replies"))
        | (F.col("_f") != F.col("reply_fingerprint"))
    )
    order = read_snapshots(spark, folder).select("snapshot_id", "started_at")
    return stale.drop("_k", "_n", "_f").join(order, "snapshot_id", "left")


def load_flights_incremental(spark: SparkSession, folder: str, table_dir: str, max_polls: int | None = None) -> DataFrame:
    """Load the pending polls of ``folder`` into ``table_dir`` and return the committed part of the table.

    ``max_polls`` loads only so many of them, the earliest first; the next run
    goes on from there.
    """
    pending = pending_polls(spark, folder, table_dir)
    if max_polls is not None:
        pending = pending.orderBy(F.col("started_at").asc_nulls_last(), "snapshot_id").limit(max_polls)
    # A written list has a known size, by which Spark picks the join; rows that land from now on make a poll pending again.
    path = f"{require_checkpoint_dir(spark)}/pending-polls-{uuid.uuid4().hex}"
    pending.write.parquet(path)
    pending = spark.read.schema(pending.schema).parquet(path)
    if pending.isEmpty():
        return read_loaded(spark, table_dir)

    polls = pending.select("snapshot_id")
    listing = read_listing(spark, folder).join(polls, "snapshot_id", "left_semi")
    fetches = read_fetches(spark, folder).join(polls, "snapshot_id", "left_semi")
    (
        cleaning.clean_flight_records(listing, fetches)
        .hint("rebalance", "snapshot_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_id")
        .parquet(f"{table_dir}/flights")
    )
    # Run names sort by time, so the newest marker of a poll that is loaded again wins.
    markers = pending.withColumn("run_group", F.lit(f"{time.time_ns():020d}"))
    markers.select(*COMMIT_SCHEMA.fieldNames()).write.mode("append").parquet(f"{table_dir}/commits")
    return read_loaded(spark, table_dir)


def read_loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed part of the flights table."""
    committed = _commits(spark, table_dir).select("snapshot_id")
    try:
        table = spark.read.parquet(f"{table_dir}/flights")
    except AnalysisException:
        return spark.createDataFrame([], _LOADED_SCHEMA)
    return table.join(committed, "snapshot_id", "left_semi").select(
        F.col("snapshot_id").cast("bigint").alias("snapshot_id"), *LOADED_COLUMNS[1:]
    )
