"""Poll completeness: how much of each poll landed and got a usable reply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.functions import duck
from aerostat.operators.replies import FLIGHT_KEY, reply_outcomes


def snapshot_completeness(snapshots: DataFrame, listing: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per poll: flights reported, landed in the listing, fetched at all, and validly fetched."""
    landed = listing.select(*FLIGHT_KEY).distinct()
    fetched = reply_outcomes(fetches).groupBy(*FLIGHT_KEY).agg(
        F.max((F.col("outcome") == "valid").cast("int")).alias("_valid")
    )
    per_poll = landed.join(fetched, FLIGHT_KEY, "left").groupBy("snapshot_id").agg(
        F.count("*").alias("landed_flights"),
        F.count("_valid").alias("fetched_flights"),
        F.count(F.when(F.col("_valid") == 1, True)).alias("valid_flights"),
    )
    return snapshots.select("snapshot_id", "status", "listed_count").join(per_poll, "snapshot_id", "left").select(
        "snapshot_id", "status", "listed_count",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("landed_flights", "fetched_flights", "valid_flights")],
    )


# DuckDB statement of the poll completeness; tests compare it with the operator.
SNAPSHOT_COMPLETENESS_SQL = f"""
WITH k AS (SELECT DISTINCT snapshot_id, flight_id FROM flight_listing),
     f AS (SELECT snapshot_id, flight_id, max(CASE WHEN {duck.is_valid_reply_sql()} THEN 1 ELSE 0 END) AS v
           FROM detail_fetches GROUP BY ALL),
     p AS (SELECT k.snapshot_id, count(*) AS landed, count(f.v) AS fetched, count(*) FILTER (WHERE f.v = 1) AS valid
           FROM k LEFT JOIN f USING (snapshot_id, flight_id) GROUP BY ALL)
SELECT s.snapshot_id, status, listed_count, CAST(coalesce(landed, 0) AS BIGINT) AS landed_flights,
       CAST(coalesce(fetched, 0) AS BIGINT) AS fetched_flights, CAST(coalesce(valid, 0) AS BIGINT) AS valid_flights
FROM snapshots s LEFT JOIN p USING (snapshot_id)
"""


def poll_health_by_feed(snapshots: DataFrame, listing: DataFrame) -> DataFrame:
    """Per polling feed: poll outcomes, poll duration, and how much of what was reported landed.

    ``landed_share`` is the flights landed in the listing over the flights the
    service reported, summed over the feed's polls; a low value points at a
    poller that stops early or drops pages.
    """
    landed = listing.select(*FLIGHT_KEY).distinct().groupBy("snapshot_id").agg(F.count("*").alias("_landed"))
    polls = snapshots.join(landed, "snapshot_id", "left")
    seconds = (F.unix_micros("completed_at") - F.unix_micros("started_at")) / F.lit(1_000_000)
    return polls.groupBy("feed").agg(
        F.count("*").alias("polls"),
        F.count(F.when(F.col("status") == "complete", True)).alias("complete"),
        F.count(F.when(F.col("status") == "retried", True)).alias("retried"),
        F.count(F.when(F.col("status") == "stopped", True)).alias("stopped"),
        F.avg(seconds).alias("avg_poll_seconds"),
        F.max(seconds).alias("max_poll_seconds"),
        F.sum("listed_count").cast("bigint").alias("listed_flights"),
        F.sum(F.coalesce("_landed", F.lit(0))).cast("bigint").alias("landed_flights"),
    ).withColumn("landed_share", F.col("landed_flights") / F.col("listed_flights"))


POLL_HEALTH_BY_FEED_SQL = """
WITH landed AS (SELECT snapshot_id, count(*) AS n FROM (SELECT DISTINCT snapshot_id, flight_id FROM flight_listing)
                GROUP BY ALL),
     p AS (SELECT s.*, coalesce(landed.n, 0) AS n,
                  (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS secs
           FROM snapshots s LEFT JOIN landed USING (snapshot_id))
SELECT feed, count(*) AS polls, count(*) FILTER (WHERE status = 'complete') AS complete,
       count(*) FILTER (WHERE status = 'retried') AS retried, count(*) FILTER (WHERE status = 'stopped') AS stopped,
       avg(secs) AS avg_poll_seconds, max(secs) AS max_poll_seconds,
       CAST(sum(listed_count) AS BIGINT) AS listed_flights, CAST(sum(n) AS BIGINT) AS landed_flights,
       sum(n) / sum(listed_count) AS landed_share
FROM p GROUP BY ALL
"""
