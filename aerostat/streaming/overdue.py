"""A live list of listed flights whose detail reply is overdue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from aerostat.operators.replies import FLIGHT_KEY, valid_replies
from aerostat.streaming.queries import AVAILABLE_NOW, _start
from aerostat.streaming.sinks import KeyedTable
from aerostat.streaming.sources import stream_table

WAITING_SCHEMA = StructType([
    StructField("snapshot_id", LongType()),
    StructField("flight_id", StringType()),
    StructField("polled_at", TimestampType()),
    StructField("answered", BooleanType()),
])


def stream_overdue_replies(
    spark: SparkSession, folder: str, state_dir: str, trigger: dict = AVAILABLE_NOW, wait: bool = True, files_per_batch: int | None = None,
    minutes: int = 30, now: str | None = None,
) -> DataFrame:
    """Listed flights that no valid reply answered within ``minutes`` of their poll.

    Listing rows and valid replies meet in the stream's state, which keeps for
    each poll and flight when it was polled and when replies came.  Whichever
    side lands first, and however late, the row is judged anew when the other
    one does; a join of two streams with watermarks would drop late rows and
    would never judge the last poll.  The table keeps the latest judgement of
    each flight.

    Without ``now`` every listed flight is judged, as after the end of both
    streams.  While they run, ``now`` (a UTC timestamp) leaves out flights
    whose time isn't over yet.
    """
    polled = stream_table(spark, folder, "flight_listing", files_per_batch).select(*FLIGHT_KEY, "polled_at", F.lit(None).cast("timestamp").alias("fetched_at"))
    replied = valid_replies(stream_table(spark, folder, "detail_fetches", files_per_batch)).select(
        *FLIGHT_KEY, F.lit(None).cast("timestamp").alias("polled_at"), "fetched_at"
    )
    state = polled.union(replied).groupBy(*FLIGHT_KEY).agg(F.max("polled_at").alias("polled_at"), F.collect_set("fetched_at").alias("fetched_at"))
    limit = F.expr(f"INTERVAL {minutes} MINUTES")
    in_time = F.exists("fetched_at", lambda t: t.between(F.col("polled_at"), F.col("polled_at") + limit))
    table = KeyedTable(f"{state_dir}/waiting", WAITING_SCHEMA, FLIGHT_KEY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.where("polled_at IS NOT NULL").withColumn("answered", in_time), batch_id)

    _start(state, state_dir, handle, "update", trigger, wait)
    overdue = table.read(spark).where("NOT answered").drop("answered")
    return overdue if now is None else overdue.where(F.col("polled_at") + limit < F.lit(now).cast("timestamp"))
