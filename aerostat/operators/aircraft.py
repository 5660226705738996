"""Aircraft over the week: their chains of flights, who flew them as what, and how many there were."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostat.functions.time import utc_day
from aerostat.operators.listing import distinct_rows

#: Sketches have 2 to this power of buckets: a standard error of 1.6 percent in 4 KB at most.
SKETCH_BITS = 12


def known(column: str) -> str:
    return f"{column} IS NOT NULL AND {column} <> 'N/A'"


def aircraft_rotations(listing: DataFrame) -> DataFrame:
    """Each flight of an aircraft linked to the next one, with the time between and whether the airports meet.

    Flights are in order of their first sighting.  ``turnaround_seconds`` is
    negative when a registration is used by two flights at once.
    ``connected`` is false when a leg in between was never seen, and null when
    one of the airports isn't known.  Sightings are reduced to one row per
    flight before an aircraft's flights come together.
    """
    when = F.struct("polled_at", "snapshot_id")
    flights = listing.where(known("registration")).groupBy("registration", "flight_id").agg(
        F.min("polled_at").alias("first_at"),
        F.max("polled_at").alias("last_at"),
        F.min_by("origin_airport_iata", when).alias("origin"),
        F.max_by("destination_airport_iata", when).alias("destination"),
    )
    order = Window.partitionBy("registration").orderBy("first_at", "flight_id")
    following = F.lead(F.struct("flight_id", "first_at", "origin")).over(order).alias("next")
    linked = flights.select("*", following).where("next IS NOT NULL")
    both_known = f"{known('destination')} AND {known('next.origin')}"
    return linked.select(
        "registration",
        "flight_id",
        F.col("next.flight_id").alias("next_flight_id"),
        F.col("destination").alias("arrival_airport"),
        F.col("next.origin").alias("departure_airport"),
        F.expr("(unix_micros(next.first_at) - unix_micros(last_at)) div 1000000").alias("turnaround_seconds"),
        F.expr(f"CASE WHEN {both_known} THEN destination = next.origin END").alias("connected"),
    )


def aircraft_register_history(listing: DataFrame) -> DataFrame:
    """Which airline flew each registration as which type, from when to when.

    A new period starts whenever the airline or the type differs from the
    sighting before; the last period has no end.  Later polls only add periods
    or give the last one an end.
    """
    rows = distinct_rows(listing.where(f"{known('registration')} AND {known('airline_icao')} AND {known('aircraft_code')}"))
    order = Window.partitionBy("registration").orderBy("polled_at", "snapshot_id", "flight_id")
    use = F.struct("airline_icao", "aircraft_code")
    changes = F.when(F.lag(use).over(order) == use, 0).otherwise(1)
    numbered = rows.select("*", changes.alias("_new")).withColumn("period", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    periods = numbered.groupBy("registration", "period", "airline_icao", "aircraft_code").agg(
        F.min("polled_at").alias("valid_from"), F.count("*").alias("sightings")
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("registration").orderBy("period"))
    return periods.select(
        "registration", F.col("period").cast("int").alias("period"), "airline_icao", "aircraft_code", "valid_from", valid_to.alias("valid_to"), "sightings"
    )


def daily_aircraft_summaries(listing: DataFrame) -> DataFrame:
    """One row per airline and UTC day with a small ``sketch`` of the registrations it flew."""
    return (
        listing.where(known("registration"))
        .groupBy("airline_icao", utc_day("polled_at").alias("day"))
        .agg(F.hll_sketch_agg("registration", F.lit(SKETCH_BITS)).alias("sketch"))
    )


def aircraft_by_day_span(summaries: DataFrame) -> DataFrame:
    """Per airline and span of days, about how many distinct aircraft it flew, from the daily summaries alone.

    Spans start and end on days that the airline has a summary for.  For each
    first day the sketches are merged day by day, so every longer span costs
    one more merge.  An airline and day may have several summaries, for
    instance one for rows that landed later; they are merged.
    """
    days = summaries.groupBy("airline_icao", "day").agg(F.hll_union_agg("sketch").alias("sketch"))
    starts = days.select(F.col("airline_icao").alias("_airline"), F.col("day").alias("first_day"))
    spans = days.join(starts, F.col("airline_icao").eqNullSafe(F.col("_airline")) & (F.col("first_day") <= F.col("day")))
    up_to = Window.partitionBy("airline_icao", "first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_union_agg("sketch").over(up_to)
    return spans.select("airline_icao", "first_day", F.col("day").alias("last_day"), F.hll_sketch_estimate(merged).alias("approx_aircraft"))


# DuckDB statements; the last one gives the exact counts that the sketches estimate.
AIRCRAFT_ROTATIONS_SQL = """
WITH sightings AS (
  SELECT *, row_number() OVER (PARTITION BY registration, flight_id ORDER BY polled_at, snapshot_id) AS up,
         row_number() OVER (PARTITION BY registration, flight_id ORDER BY polled_at DESC, snapshot_id DESC) AS down
  FROM flight_listing WHERE registration <> 'N/A'),
flights AS (
  SELECT f.registration, f.flight_id, f.polled_at AS first_at, l.polled_at AS last_at,
         f.origin_airport_iata AS o, l.destination_airport_iata AS d
  FROM sightings f JOIN sightings l USING (registration, flight_id) WHERE f.up = 1 AND l.down = 1),
linked AS (
  SELECT *, lead(flight_id) OVER w AS next_flight_id, lead(o) OVER w AS next_o, lead(first_at) OVER w AS next_at
  FROM flights WINDOW w AS (PARTITION BY registration ORDER BY first_at, flight_id))
SELECT registration, flight_id, next_flight_id, d AS arrival_airport, next_o AS departure_airport,
       CAST(trunc((epoch_us(next_at) - epoch_us(last_at)) / 1000000) AS BIGINT) AS turnaround_seconds,
       CASE WHEN d <> 'N/A' AND next_o <> 'N/A' THEN d = next_o END AS connected
FROM linked WHERE next_flight_id IS NOT NULL
"""

AIRCRAFT_REGISTER_HISTORY_SQL = """
WITH rows AS (
  SELECT DISTINCT ON (snapshot_id, flight_id) * FROM flight_listing
  WHERE registration <> 'N/A' AND airline_icao <> 'N/A' AND aircraft_code <> 'N/A'),
marked AS (
  SELECT *, row_number() OVER w AS place,
         lag(airline_icao) OVER w IS DISTINCT FROM airline_icao OR lag(aircraft_code) OVER w IS DISTINCT FROM aircraft_code AS starts
  FROM rows WINDOW w AS (PARTITION BY registration ORDER BY polled_at, snapshot_id, flight_id)),
starts AS (
  SELECT *, lead(polled_at) OVER w AS valid_to, lead(place) OVER w AS next_place, row_number() OVER w AS period
  FROM marked WHERE starts WINDOW w AS (PARTITION BY registration ORDER BY place))
SELECT s.registration, CAST(s.period AS INT) AS period, s.airline_icao, s.aircraft_code, s.polled_at AS valid_from, s.valid_to,
       count(*) AS sightings
FROM starts s JOIN marked m ON m.registration = s.registration AND m.place >= s.place AND (s.next_place IS NULL OR m.place < s.next_place)
GROUP BY ALL
"""

DISTINCT_AIRCRAFT_BY_DAY_SPAN_SQL = """
WITH seen AS (
  SELECT DISTINCT airline_icao, registration, CAST(epoch_us(polled_at) // 86400000000 AS INT) AS day
  FROM flight_listing WHERE registration <> 'N/A'),
days AS (SELECT DISTINCT airline_icao, day FROM seen),
spans AS (SELECT a.airline_icao, a.day AS first_day, b.day AS last_day FROM days a JOIN days b ON a.airline_icao = b.airline_icao AND a.day <= b.day)
SELECT s.airline_icao, DATE '1970-01-01' + s.first_day AS first_day, DATE '1970-01-01' + s.last_day AS last_day, count(DISTINCT registration) AS aircraft
FROM spans s JOIN seen x ON x.airline_icao = s.airline_icao AND x.day BETWEEN s.first_day AND s.last_day GROUP BY ALL
"""
