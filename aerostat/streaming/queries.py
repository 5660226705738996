"""Structured Streaming versions of the listing and reply pipelines.

Every query reads landed tables as streams, keeps its progress in a
checkpoint under ``state_dir`` and writes through an idempotent sink (see
``sinks``), so it can be stopped and restarted at any point without losing or
doubling rows.  The functions run the stream over everything available
(``availableNow``) and return the sink's current table; pass another
``trigger`` (for example ``{"processingTime": "1 minute"}``) and
``wait=False`` to keep a query running.

Nothing is dropped for lateness unless a ``watermark`` delay is given: the
exact results need state for every key ever seen, and a watermark is the knob
that bounds that state when some lateness may be given up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerostat.functions.text import EMERGENCY_SQUAWKS
from aerostat.operators import cleaning
from aerostat.operators.replies import FLIGHT_KEY, quarantine_bad_fetches, valid_replies
from aerostat.sources.tables import FETCHES_SCHEMA
from aerostat.streaming.sinks import AppendLog, KeyedTable
from aerostat.streaming.sources import stream_table

AVAILABLE_NOW = {"availableNow": True}


def _start(
    stream: DataFrame, state_dir: str, handler: Callable[[DataFrame, int], None], mode: str, trigger: dict, wait: bool
) -> StreamingQuery:
    q = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(handler)
        .trigger(**trigger)
        .start()
    )
    if wait:
        q.awaitTermination()
    return q


def _schema(df: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType) for f in df.schema.fields])


def stream_fetch_dedup(
    spark: SparkSession, folder: str, state_dir: str, trigger: dict = AVAILABLE_NOW, wait: bool = True, files_per_batch: int | None = None
) -> DataFrame:
    """Pass each detail reply through once: re-landed copies (same fetch_id) are dropped.

    The de-duplication state holds every fetch_id seen, so a copy landing
    hours later is still recognised.
    """
    sink = AppendLog(f"{state_dir}/replies", FETCHES_SCHEMA)
    stream = stream_table(spark, folder, "detail_fetches", files_per_batch).dropDuplicates(["fetch_id"])
    _start(stream, state_dir, sink.write, "append", trigger, wait)
    return sink.read(spark)


def _listing(spark: SparkSession, folder: str, watermark: str | None, files_per_batch: int | None = None) -> DataFrame:
    s = stream_table(spark, folder, "flight_listing", files_per_batch)
    return s.withWatermark("polled_at", watermark) if watermark else s


def _upsert(
    spark: SparkSession, stream: DataFrame, state_dir: str, key: list[str], trigger: dict, wait: bool
) -> DataFrame:
    sink = KeyedTable(f"{state_dir}/table", _schema(stream), key)
    _start(stream, state_dir, sink.write, "update", trigger, wait)
    return sink.read(spark)


def stream_active_counts_per_poll(
    spark: SparkSession, folder: str, state_dir: str, trigger: dict = AVAILABLE_NOW, wait: bool = True, files_per_batch: int | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Live distinct airborne flights per (poll, airline), updated in place as rows land."""
    stream = (
        _listing(spark, folder, watermark, files_per_batch)
        .where(F.col("on_ground") == 0)
        .dropDuplicates(["snapshot_id", "flight_id"])
        .groupBy("snapshot_id", "airline_icao")
        .agg(F.count("*").alias("flights"))
    )
    return _upsert(spark, stream, state_dir, ["snapshot_id", "airline_icao"], trigger, wait)


_POSITION = ["snapshot_id", "latitude", "longitude", "altitude", "heading", "ground_speed", "on_ground"]


def stream_latest_position(
    spark: SparkSession, folder: str, state_dir: str, trigger: dict = AVAILABLE_NOW, wait: bool = True, files_per_batch: int | None = None
) -> DataFrame:
    """Live latest position per flight: the row with the greatest polled_at, then snapshot_id.

    The state is one struct per flight and the maximum is order-free, so rows
    may arrive in any order.
    """
    latest = F.max(F.struct("polled_at", *_POSITION)).alias("_l")
    stream = _listing(spark, folder, None, files_per_batch).groupBy("flight_id").agg(latest).select(
        "flight_id", F.col("_l.snapshot_id").alias("snapshot_id"), F.col("_l.polled_at").alias("polled_at"),
        *[F.col(f"_l.{c}").alias(c) for c in _POSITION[1:]],
    )
    return _upsert(spark, stream, state_dir, ["flight_id"], trigger, wait)


def stream_hourly_airline_windows(
    spark: SparkSession, folder: str, state_dir: str, trigger: dict = AVAILABLE_NOW, wait: bool = True, files_per_batch: int | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Event-time hourly windows of distinct airborne flights per airline."""
    w = F.window("polled_at", "1 hour")
    stream = (
        _listing(spark, folder, watermark, files_per_batch)
        .where(F.col("on_ground") == 0)
        .select(w.start.alias("window_start"), w.end.alias("window_end"), "airline_icao", "flight_id")
        .dropDuplicates(["window_start", "airline_icao", "flight_id"])
        .groupBy("window_start", "window_end", "airline_icao")
        .agg(F.count("*").alias("flights"))
    )
    return _upsert(spark, stream, state_dir, ["window_start", "airline_icao"], trigger, wait)


def stream_emergency_alerts(
    spark: SparkSession, folder: str, state_dir: str, trigger: dict = AVAILABLE_NOW, wait: bool = True, files_per_batch: int | None = None
) -> DataFrame:
    """One alert per (flight, emergency code): its first sighting, whatever the arrival order.

    An alert is written when it is new, and again only if an earlier sighting
    lands later; further sightings write nothing.
    """
    first = F.min(F.struct("polled_at", "snapshot_id", "latitude", "longitude")).alias("_f")
    stream = (
        _listing(spark, folder, None, files_per_batch)
        .where(F.col("squawk").isin(*EMERGENCY_SQUAWKS))
        .groupBy("flight_id", "squawk")
        .agg(first)
        .select(
            "flight_id", "squawk", F.col("_f.polled_at").alias("first_seen"),
            F.col("_f.snapshot_id").alias("snapshot_id"), F.col("_f.latitude").alias("latitude"),
            F.col("_f.longitude").alias("longitude"),
        )
    )
    alerts = KeyedTable(f"{state_dir}/table", _schema(stream), ["flight_id", "squawk"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A first sighting only ever moves back in time, so an equal earlier row is the current one.
        alerts.write(batch.subtract(alerts.read_before(spark, batch_id)), batch_id)

    _start(stream, state_dir, handle, "update", trigger, wait)
    return alerts.read(spark)


SESSION_SCHEMA = T.StructType([
    T.StructField("flight_id", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("sightings", T.LongType()),
])


def sessions(sightings: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each flight's sightings into sessions separated by more than ``gap_seconds``."""
    order = Window.partitionBy("flight_id").orderBy("polled_at", "snapshot_id")
    gap = F.unix_micros("polled_at") - F.lag(F.unix_micros("polled_at")).over(order)
    starts = sightings.withColumn("_new", F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("flight_id", "_session").agg(
        F.min("polled_at").alias("session_start"),
        F.max("polled_at").alias("session_end"),
        F.count("*").alias("sightings"),
    ).drop("_session")


def stream_flight_sessions(
    spark: SparkSession, folder: str, state_dir: str, trigger: dict = AVAILABLE_NOW, wait: bool = True, files_per_batch: int | None = None,
    gap_seconds: int = 1800,
) -> DataFrame:
    """Sessions of each flight's sightings, recomputed for the flights each micro-batch touches.

    The stream's state holds the set of sightings of each flight.  A batch
    gets the whole set of every flight it touches, and the sessions made from
    it replace the flight's earlier ones, so a late sighting that bridges or
    splits sessions is handled exactly and no earlier batch is read again.
    """
    table = KeyedTable(f"{state_dir}/sessions", SESSION_SCHEMA, ["flight_id"], replace_groups=True)
    seen = F.collect_set(F.struct("snapshot_id", "polled_at")).alias("_seen")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("flight_id", F.inline("_seen")).dropDuplicates(["snapshot_id", "flight_id"])
        table.write(sessions(rows, gap_seconds), batch_id)

    stream = _listing(spark, folder, None, files_per_batch).groupBy("flight_id").agg(seen)
    _start(stream, state_dir, handle, "update", trigger, wait)
    return table.read(spark)


# Columns of the streamed flights table.
STREAM_FLIGHT_COLUMNS = [
    "snapshot_id", "flight_id", "fetch_id", "on_ground", "ground_speed", "airline_icao", "aircraft_model",
    "origin_airport_name", "destination_airport_name",
]


def stream_clean_flights(
    spark: SparkSession, folder: str, state_dir: str, trigger: dict = AVAILABLE_NOW, wait: bool = True, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the flights table current as listing rows and replies land, in any order.

    Listing rows and valid replies meet in the stream's state, which keeps for
    each (snapshot_id, flight_id) the listing row and the chosen reply (latest
    fetched_at, then largest fetch_id).  A batch writes the flights it
    completes or changes and reads nothing that landed earlier: a better reply
    arriving later replaces the row, a listing row arriving after its reply
    creates it.  A second stream sets invalid replies aside in ``quarantine``.
    """
    fetches = stream_table(spark, folder, "detail_fetches", files_per_batch)
    bad = quarantine_bad_fetches(fetches)
    quarantine = AppendLog(f"{state_dir}/quarantine", _schema(bad))
    aside = _start(bad, f"{state_dir}/set_aside", quarantine.write, "append", trigger, wait=False)

    names = ["aircraft_model", "origin_airport_name", "destination_airport_name"]
    cleaned = valid_replies(fetches).select(*FLIGHT_KEY, "fetched_at", "fetch_id", *cleaning.reply_columns(F.col("reply"), F.col("payload")))
    replied = cleaned.select(*FLIGHT_KEY, F.struct("fetched_at", "fetch_id", *names).alias("reply"))
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("None")).alias(c) for c in ("on_ground", "ground_speed", "airline_icao")]
    listed = stream_table(spark, folder, "flight_listing", files_per_batch).select(*FLIGHT_KEY, F.struct(*texts).alias("listed"))
    flights = (
        listed.unionByName(replied, allowMissingColumns=True)
        .groupBy(*FLIGHT_KEY)
        .agg(F.max("listed").alias("listed"), F.max("reply").alias("reply"))
        .where("listed IS NOT NULL AND reply IS NOT NULL")
        .select(*FLIGHT_KEY, "listed.*", "reply.*")
        .select(*STREAM_FLIGHT_COLUMNS)
    )
    table = KeyedTable(f"{state_dir}/flights", _schema(flights), FLIGHT_KEY)
    _start(flights, state_dir, table.write, "update", trigger, wait)
    if wait:
        aside.awaitTermination()
    return table.read(spark)


LATE_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("flight_id", T.StringType()),
    T.StructField("airline_icao", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("landed_batch", T.LongType()),
    T.StructField("watermark", T.TimestampType()),
    T.StructField("late_by_seconds", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
])


def stream_late_row_audit(
    spark: SparkSession, folder: str, state_dir: str, delay_seconds: int = 600, block_rows: int = 1_000_000,
    trigger: dict = AVAILABLE_NOW, wait: bool = True, files_per_batch: int | None = None,
) -> DataFrame:
    """Listing rows that landed after the watermark had passed their poll.

    The watermark a row meets is the greatest ``polled_at`` landed before it
    (in earlier batches, earlier files of its batch, or earlier rows of its
    file) minus ``delay_seconds``.  Each late row is reported with that
    watermark, how late it was, and the hourly event-time window it would
    have changed; a watermarked windowed aggregation would have dropped it.
    """
    maxima = AppendLog(f"{state_dir}/maxima", T.StructType([T.StructField("max_polled_at", T.TimestampType())]))
    audit = AppendLog(f"{state_dir}/late_rows", LATE_SCHEMA)
    src = stream_table(spark, folder, "flight_listing", files_per_batch).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = maxima.read_before(spark, batch_id).agg(F.max("max_polled_at").alias("_prev"))
        # Landing order is (file, row index).  Rows are cut into blocks of
        # ``block_rows``; the maxima of earlier blocks come from a prefix over
        # the (few) blocks, the rows before a row in its block from a window
        # bounded by the block size, so no task ever holds a whole file.
        blocked = batch.withColumn("_block", F.floor(F.col("_row") / block_rows))
        per_block = blocked.groupBy("_file", "_block").agg(F.max("polled_at").alias("_block_max"))
        prefix = per_block.withColumn(
            "_earlier_blocks",
            F.max("_block_max").over(Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)),
        ).select("_file", "_block", "_earlier_blocks")
        in_block = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
        rows = blocked.withColumn("_earlier_rows", F.max("polled_at").over(in_block)).join(prefix, ["_file", "_block"])
        rows = rows.withColumn("_one", F.lit(1)).join(F.broadcast(before.withColumn("_one", F.lit(1))), "_one")
        seen = F.greatest("_prev", "_earlier_blocks", "_earlier_rows")
        mark = F.timestamp_seconds(F.unix_seconds(seen) - delay_seconds)
        w = F.window("polled_at", "1 hour")
        late = rows.withColumn("watermark", mark).where(F.col("polled_at") < F.col("watermark")).select(
            "snapshot_id", "flight_id", "airline_icao", "polled_at", F.lit(batch_id).cast("long").alias("landed_batch"),
            "watermark",
            (F.unix_seconds("watermark") - F.unix_seconds("polled_at")).alias("late_by_seconds"),
            w.start.alias("window_start"), w.end.alias("window_end"),
        )
        audit.write(late, batch_id)
        maxima.write(batch.agg(F.max("polled_at").alias("max_polled_at")), batch_id)
        batch.unpersist()

    _start(src, state_dir, handle, "append", trigger, wait)
    return audit.read(spark)
