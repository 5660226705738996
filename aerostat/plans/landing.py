"""Writing the cleaned tables and the rows set aside, each in its own folder.

The flights table is written partitioned by poll, so later readers prune to
the polls they need; quarantined replies, orphan replies and listing rows
that break a rule are written apart from it for retry and audit, and the
listing rows that pass every rule are written as the accepted listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostat.operators import cleaning, listing as L, replies
from aerostat.sources import read_fetches, read_listing


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def land_flights(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the flights table (partitioned by snapshot_id) and return it as written."""
    flights = cleaning.clean_flight_records(read_listing(spark, folder), read_fetches(spark, folder))
    # Rebalancing on the partition column keeps one poll's rows in few files,
    # while adaptive execution splits a poll that is much larger than the rest.
    path = _write(flights.hint("rebalance", "snapshot_id"), f"{out_dir}/flights", "snapshot_id")
    return spark.read.schema(flights.schema).parquet(path).select(*cleaning.FLIGHT_COLUMNS)


def land_quarantine(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the replies that cannot become flight rows, with their reason, and return them."""
    quarantined = replies.quarantine_bad_fetches(read_fetches(spark, folder))
    return spark.read.schema(quarantined.schema).parquet(_write(quarantined, f"{out_dir}/quarantine"))


def land_orphans(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the replies whose poll and flight have no listing row, and return them."""
    orphans = replies.orphan_replies(read_listing(spark, folder), read_fetches(spark, folder))
    return spark.read.schema(orphans.schema).parquet(_write(orphans, f"{out_dir}/orphans"))


def land_listing_checks(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write rejected listing rows (one per broken rule) and accepted rows apart; return the rejects."""
    listing = read_listing(spark, folder)
    rejected = L.validate_listing_rows(listing)
    path = _write(rejected, f"{out_dir}/rejected")
    rejected = spark.read.schema(rejected.schema).parquet(path)
    accepted = L.distinct_rows(listing).join(rejected.select(*L.KEY).distinct(), L.KEY, "left_anti")
    _write(accepted, f"{out_dir}/accepted")
    return rejected
