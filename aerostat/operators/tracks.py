"""One continuous track per flight, merged from the trails of successive polls.

Every poll that sees a flight records its trail so far, so the trails of a
flight overlap and sometimes disagree.  The merged track has each recorded
second once, as the latest poll gives it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostat.functions.duck import haversine_sql
from aerostat.functions.geo import haversine_km
from aerostat.operators.cleaning import TRAIL_COLUMNS, TRAIL_KEYS
from aerostat.operators.trails import TRAIL_POINTS_SQL


def merge_flight_tracks(flights: DataFrame) -> DataFrame:
    """Rows ``flight_id, seq, ts, lat, lng, alt, spd, hd, km_flown``, one for each second that any trail of a flight has.

    Points without time or position are left out.  Where polls disagree about
    a second, the greatest ``snapshot_id`` counts, and within its trail the
    point stored first; all values come from that point.  ``km_flown`` adds up
    the great-circle distances along the track so far.

    The trails move once, packed as arrays, to the task of their flight.
    Unpacking, merging and adding up all keep that partitioning, and sort with
    spilling however long a track gets.
    """
    packed = flights.select("flight_id", "snapshot_id", *TRAIL_COLUMNS).repartition("flight_id")
    zipped = F.arrays_zip(*[F.col(c).alias(k) for c, (k, _) in zip(TRAIL_COLUMNS, TRAIL_KEYS, strict=True)])
    points = packed.select("flight_id", "snapshot_id", F.posexplode(zipped).alias("pos", "p")).select(
        "flight_id", "snapshot_id", "pos", *[F.col("p")[k].alias(k) for k, _ in TRAIL_KEYS]
    )
    usable = points.where("ts IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)")
    newest = F.max_by(F.struct("lat", "lng", "alt", "spd", "hd"), F.struct("snapshot_id", -F.col("pos"))).alias("p")
    merged = usable.groupBy("flight_id", "ts").agg(newest).select("flight_id", "ts", "p.*")

    order = Window.partitionBy("flight_id").orderBy("ts")
    leg = haversine_km(F.lag("lat").over(order), F.lag("lng").over(order), "lat", "lng")
    legs = merged.select("*", F.row_number().over(order).alias("seq"), F.coalesce(leg, F.lit(0.0)).alias("_km"))
    return legs.select(
        "flight_id", "seq", "ts", "lat", "lng", "alt", "spd", "hd",
        F.sum("_km").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("km_flown"),
    )


# DuckDB statement of the merged tracks, picking points by rank over the unnested trails.
MERGE_FLIGHT_TRACKS_SQL = f"""
WITH points AS ({TRAIL_POINTS_SQL}),
merged AS (
  SELECT * FROM points
  WHERE ts IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)
  QUALIFY row_number() OVER (PARTITION BY flight_id, ts ORDER BY snapshot_id DESC, pos) = 1),
legs AS (
  SELECT *, lag(lat) OVER w AS plat, lag(lng) OVER w AS plng, row_number() OVER w AS seq
  FROM merged WINDOW w AS (PARTITION BY flight_id ORDER BY ts))
SELECT flight_id, CAST(seq AS INT) AS seq, ts, lat, lng, alt, spd, hd,
       sum(coalesce({haversine_sql("plat", "plng", "lat", "lng")}, 0)) OVER (PARTITION BY flight_id ORDER BY ts) AS km_flown
FROM legs
"""
