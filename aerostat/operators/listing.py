"""Analyses of the landed listing: quality checks and the week's activity.

All functions take the raw ``flight_listing`` table (rows that share
``(snapshot_id, flight_id)`` are re-landed copies) and reference lists where
needed.  Distinct counts are planned by Spark as a two-level aggregation, so
the first shuffle spreads on (key, flight_id) even when one airline or airport
holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.functions.text import EMERGENCY_SQUAWKS
from aerostat.functions.time import utc_day
from aerostat.operators.ranking import global_top_n_with_ties, pick_per_group

KEY = ["snapshot_id", "flight_id"]


def airborne():
    """Listing rows reported in the air."""
    return F.col("on_ground") == 0


def distinct_rows(listing: DataFrame) -> DataFrame:
    """One row per (snapshot_id, flight_id): re-landed copies removed."""
    return listing.dropDuplicates(KEY)


def listing_rules() -> dict:
    """Rules a listing row must satisfy, by name: each maps to its "broken" test."""
    return {
        "lat_range": ~F.coalesce(F.col("latitude").between(-90, 90), F.lit(False)),
        "lng_range": ~F.coalesce(F.col("longitude").between(-180, 180), F.lit(False)),
        "on_ground_value": F.col("on_ground").isNull() | ~F.col("on_ground").isin(0, 1),
        "speed_range": F.col("ground_speed").isNull() | ~F.col("ground_speed").between(0, 1000),
        "heading_range": F.col("heading").isNull() | ~F.col("heading").between(0, 359),
        "flight_id_format": F.col("flight_id").isNull() | ~F.col("flight_id").rlike(r"^[0-9a-f]{8}\z"),
        "lost_position": (F.col("latitude") == 0) & (F.col("longitude") == 0),
        "duplicate_listing": F.col("_copies") > 1,
    }


def validate_listing_rows(listing: DataFrame) -> DataFrame:
    """Listing rows that break a rule: one row per distinct row and broken rule."""
    rows = listing.groupBy(*KEY).agg(
        F.count("*").alias("_copies"),
        *[F.first(c).alias(c) for c in ("latitude", "longitude", "on_ground", "ground_speed", "heading")],
    )
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in listing_rules().items()]),
        lambda r: r.isNotNull(),
    )
    return rows.select(*KEY, F.explode(broken).alias("rule"))


def latest_flight_state(listing: DataFrame) -> DataFrame:
    """One row per flight_id: its latest sighting plus first/last sighting and count.

    The latest sighting is the row with the greatest ``polled_at``, then the
    greatest ``snapshot_id``.  The result depends only on the set of rows, so
    merging the same rows again, or in another order, gives the same table.
    """
    rows = distinct_rows(listing)
    state_cols = ["snapshot_id", "latitude", "longitude", "altitude", "ground_speed", "on_ground", "airline_icao",
                  "polled_at", "heading"]
    return pick_per_group(
        rows, ["flight_id"], [-F.unix_micros("polled_at"), -F.col("snapshot_id")], state_cols,
        extra=[
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
            F.count("*").alias("sightings"),
        ],
    )


def upsert_latest_flight_state(listing: DataFrame) -> DataFrame:
    """Current state per flight id with first and last sighting and sighting count."""
    return latest_flight_state(listing).select(
        "flight_id", "snapshot_id", "latitude", "longitude", "altitude", "ground_speed", "on_ground",
        "airline_icao", "first_seen", "last_seen", "sightings",
    )


def airline_codes_unmatched(listing: DataFrame, airlines: DataFrame) -> DataFrame:
    """Airline codes flying in the listing but missing from the airline reference list."""
    rows = distinct_rows(listing.select(*KEY, "airline_icao")).where(F.col("airline_icao") != "N/A")
    unmatched = rows.join(airlines.select("airline_icao"), "airline_icao", "left_anti")
    return unmatched.groupBy("airline_icao").agg(
        F.count("*").alias("listing_rows"), F.countDistinct("flight_id").alias("flights")
    )


def airport_name_collisions(airports: DataFrame) -> DataFrame:
    """Airport names shared by two or more airport codes (they merge in name-keyed analyses)."""
    return (
        airports.groupBy("airport_name")
        .agg(F.sort_array(F.collect_set("airport_iata")).alias("airport_codes"))
        .select("airport_name", F.size("airport_codes").cast("bigint").alias("n_airports"), "airport_codes")
        .where(F.col("n_airports") >= 2)
    )


def registration_type_conflicts(listing: DataFrame) -> DataFrame:
    """Registrations reported with more than one aircraft type."""
    return (
        listing.where(F.col("registration") != "N/A")
        .groupBy("registration")
        .agg(
            F.sort_array(F.collect_set("aircraft_code")).alias("aircraft_codes"),
            F.countDistinct("flight_id").alias("flights"),
        )
        .where(F.size("aircraft_codes") >= 2)
    )


def callsign_conflicts(listing: DataFrame) -> DataFrame:
    """Per poll, callsigns broadcast by more than one flight at once."""
    return (
        listing.where(F.col("callsign").isNotNull() & (F.col("callsign") != ""))
        .groupBy("snapshot_id", "callsign")
        .agg(F.sort_array(F.collect_set("flight_id")).alias("flight_ids"))
        .where(F.size("flight_ids") >= 2)
    )


def emergency_squawk_alerts(listing: DataFrame) -> DataFrame:
    """Every sighting of a flight squawking an emergency code, with its position."""
    meaning = F.create_map(*[x for kv in EMERGENCY_SQUAWKS.items() for x in map(F.lit, kv)])
    return (
        listing.where(F.col("squawk").isin(*EMERGENCY_SQUAWKS))
        .dropDuplicates(KEY)
        .select(*KEY, "squawk", meaning[F.col("squawk")].alias("meaning"), "polled_at", "latitude", "longitude",
                "altitude")
    )


def flight_leg_summary(listing: DataFrame) -> DataFrame:
    """One row per flight over all polls: sighting span, airborne sightings, peaks, registrations."""
    rows = distinct_rows(listing)
    return rows.groupBy("flight_id").agg(
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
        F.count("*").alias("sightings"),
        F.count(F.when(airborne(), True)).alias("airborne_sightings"),
        F.max("altitude").alias("max_altitude"),
        F.max("ground_speed").alias("max_ground_speed"),
        F.countDistinct(F.when(F.col("registration") != "N/A", F.col("registration"))).alias("registrations"),
    )


def snapshot_flight_changes(snapshots: DataFrame, listing: DataFrame) -> DataFrame:
    """Flights that appeared or disappeared between consecutive polls of a feed.

    The previous poll of each poll comes from a ``lag`` over the (small)
    snapshots table; the two listings are then compared with one full outer
    join on (snapshot_id, flight_id).
    """
    from pyspark.sql import Window

    order = Window.partitionBy("feed").orderBy("started_at", "snapshot_id")
    chain = snapshots.select("snapshot_id", F.lag("snapshot_id").over(order).alias("prev_id"))
    seen = listing.select(*KEY).distinct().join(snapshots.select("snapshot_id"), "snapshot_id", "left_semi")
    current = seen.withColumn("_cur", F.lit(True))
    carried = (
        seen.join(chain.where(F.col("prev_id").isNotNull()).select(
            F.col("prev_id").alias("snapshot_id"), F.col("snapshot_id").alias("next_id")), "snapshot_id")
        .select(F.col("next_id").alias("snapshot_id"), "flight_id", F.lit(True).alias("_prev"))
    )
    both = current.join(carried, KEY, "full_outer")
    return both.where(F.col("_cur").isNull() | F.col("_prev").isNull()).select(
        *KEY, F.when(F.col("_cur").isNull(), F.lit("disappeared")).otherwise(F.lit("appeared")).alias("change")
    )


def airline_daily_activity(listing: DataFrame) -> DataFrame:
    """Per UTC day and airline code: distinct flights, sightings and airborne sightings."""
    rows = distinct_rows(listing)
    return rows.groupBy(utc_day("polled_at").alias("day"), "airline_icao").agg(
        F.countDistinct("flight_id").alias("flights"),
        F.count("*").alias("sightings"),
        F.count(F.when(airborne(), True)).alias("airborne_sightings"),
    )


def airport_daily_movements(listing: DataFrame) -> DataFrame:
    """Per UTC day and airport code: departures at first sighting, arrivals at last sighting."""
    spans = pick_per_group(
        listing,
        ["flight_id"],
        [F.col("polled_at"), F.col("origin_airport_iata"), F.col("destination_airport_iata")],
        ["origin_airport_iata", "destination_airport_iata", "polled_at"],
        extra=[F.max("polled_at").alias("last_seen")],
    )
    moves = spans.select(
        F.inline(F.array(
            F.struct(utc_day("polled_at").alias("day"), F.col("origin_airport_iata").alias("airport_iata"),
                     F.lit(1).alias("d"), F.lit(0).alias("a")),
            F.struct(utc_day("last_seen").alias("day"), F.col("destination_airport_iata").alias("airport_iata"),
                     F.lit(0).alias("d"), F.lit(1).alias("a")),
        ))
    ).where(F.col("airport_iata").isNotNull() & (F.col("airport_iata") != "N/A"))
    return moves.groupBy("day", "airport_iata").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals")
    )


def _known_pair(listing: DataFrame) -> DataFrame:
    return listing.where(
        (F.col("origin_airport_iata") != "N/A") & (F.col("destination_airport_iata") != "N/A")
    )


def route_popularity(listing: DataFrame, n: int = 20) -> DataFrame:
    """The n most flown ordered airport pairs by distinct flights, ties at the edge kept."""
    counts = _known_pair(listing).groupBy("origin_airport_iata", "destination_airport_iata").agg(
        F.countDistinct("flight_id").alias("flights")
    )
    return global_top_n_with_ties(counts, "flights", n)


def fleet_mix_by_airline(listing: DataFrame) -> DataFrame:
    """Per airline and aircraft type: distinct aircraft, flights and share of the airline's flights."""
    mix = listing.groupBy("airline_icao", "aircraft_code").agg(
        F.countDistinct(F.when(F.col("registration") != "N/A", F.col("registration"))).alias("aircraft"),
        F.countDistinct("flight_id").alias("flights"),
    )
    totals = listing.groupBy("airline_icao").agg(F.countDistinct("flight_id").alias("_total"))
    return mix.join(totals, mix["airline_icao"].eqNullSafe(totals["airline_icao"])).select(
        mix["airline_icao"], "aircraft_code", "aircraft", "flights", (F.col("flights") / F.col("_total")).alias("share")
    )


def aircraft_utilization(listing: DataFrame) -> DataFrame:
    """Per registration: flights, airborne sightings, airlines and sighting span."""
    rows = distinct_rows(listing.where(F.col("registration") != "N/A"))
    return rows.groupBy("registration").agg(
        F.countDistinct("flight_id").alias("flights"),
        F.count(F.when(airborne(), True)).alias("airborne_sightings"),
        F.countDistinct("airline_icao").alias("airlines"),
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
    )


def cruise_altitude_by_type(listing: DataFrame) -> DataFrame:
    """Per aircraft type: flights, mean of their peak altitudes and the highest altitude.

    A flight's peak is its greatest airborne altitude; a flight reported with
    several types counts under each of them with that same peak.
    """
    per_flight = listing.where(airborne()).groupBy("flight_id").agg(
        F.max("altitude").alias("_peak"), F.collect_set("aircraft_code").alias("_codes"),
        F.max(F.col("aircraft_code").isNull().cast("int")).alias("_null_code"),
    )
    codes = F.when(F.col("_null_code") == 1, F.concat("_codes", F.array(F.lit(None).cast("string")))).otherwise(
        F.col("_codes")
    )
    peaks = per_flight.select("_peak", F.explode(codes).alias("aircraft_code"))
    return peaks.groupBy("aircraft_code").agg(
        F.count("*").alias("flights"),
        F.avg("_peak").alias("avg_peak_altitude"),
        F.max("_peak").alias("max_altitude"),
    )


def busiest_airline_week(listing: DataFrame) -> DataFrame:
    """Over the week, the known airline(s) with the most distinct airborne flights."""
    counts = (
        listing.where(airborne() & (F.col("airline_icao") != "N/A"))
        .groupBy("airline_icao")
        .agg(F.countDistinct("flight_id").alias("flights"))
    )
    return global_top_n_with_ties(counts, "flights", 1, rank_col=None)


def airport_degree(listing: DataFrame) -> DataFrame:
    """Per airport: distinct destinations and origins, and distinct flights out and in."""
    edges = _known_pair(listing).where(F.col("origin_airport_iata") != F.col("destination_airport_iata"))
    sides = edges.select(
        "flight_id",
        F.inline(F.array(
            F.struct(F.col("origin_airport_iata").alias("airport_iata"),
                     F.col("destination_airport_iata").alias("other"), F.lit(True).alias("out")),
            F.struct(F.col("destination_airport_iata").alias("airport_iata"),
                     F.col("origin_airport_iata").alias("other"), F.lit(False).alias("out")),
        )),
    )
    return sides.groupBy("airport_iata").agg(
        F.countDistinct(F.when(F.col("out"), F.col("other"))).alias("out_degree"),
        F.countDistinct(F.when(~F.col("out"), F.col("other"))).alias("in_degree"),
        F.countDistinct(F.when(F.col("out"), F.col("flight_id"))).alias("out_flights"),
        F.countDistinct(F.when(~F.col("out"), F.col("flight_id"))).alias("in_flights"),
    )


# DuckDB statements of the listing analyses; tests compare them with the operators.
_ROWS = "(SELECT DISTINCT ON (snapshot_id, flight_id) * FROM flight_listing)"
_DAY = "CAST(timezone('UTC', {}) AS DATE)"

VALIDATE_LISTING_ROWS_SQL = """
WITH g AS (SELECT snapshot_id, flight_id, count(*) AS copies, any_value(latitude) AS lat, any_value(longitude) AS lng,
                  any_value(on_ground) AS og, any_value(ground_speed) AS gs, any_value(heading) AS hd
           FROM flight_listing GROUP BY ALL)
SELECT snapshot_id, flight_id, 'lat_range' AS rule FROM g WHERE NOT coalesce(lat BETWEEN -90 AND 90, false)
UNION ALL SELECT snapshot_id, flight_id, 'lng_range' FROM g WHERE NOT coalesce(lng BETWEEN -180 AND 180, false)
UNION ALL SELECT snapshot_id, flight_id, 'on_ground_value' FROM g WHERE og IS NULL OR og NOT IN (0, 1)
UNION ALL SELECT snapshot_id, flight_id, 'speed_range' FROM g WHERE gs IS NULL OR gs NOT BETWEEN 0 AND 1000
UNION ALL SELECT snapshot_id, flight_id, 'heading_range' FROM g WHERE hd IS NULL OR hd NOT BETWEEN 0 AND 359
UNION ALL SELECT snapshot_id, flight_id, 'flight_id_format' FROM g WHERE NOT regexp_full_match(flight_id, '[0-9a-f]{8}')
UNION ALL SELECT snapshot_id, flight_id, 'lost_position' FROM g WHERE lat = 0 AND lng = 0
UNION ALL SELECT snapshot_id, flight_id, 'duplicate_listing' FROM g WHERE copies > 1
"""

UPSERT_LATEST_FLIGHT_STATE_SQL = f"""
WITH r AS {_ROWS},
     latest AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY polled_at DESC,
                snapshot_id DESC) = 1),
     span AS (SELECT flight_id, min(polled_at) AS first_seen, max(polled_at) AS last_seen,
                     count(DISTINCT snapshot_id) AS sightings FROM r GROUP BY ALL)
SELECT flight_id, snapshot_id, latitude, longitude, altitude, ground_speed, on_ground, airline_icao, first_seen,
       last_seen, sightings
FROM latest JOIN span USING (flight_id)
"""

AIRLINE_CODES_UNMATCHED_SQL = f"""
SELECT airline_icao, count(*) AS listing_rows, count(DISTINCT flight_id) AS flights FROM {_ROWS}
WHERE airline_icao <> 'N/A' AND airline_icao NOT IN (SELECT airline_icao FROM airlines) GROUP BY ALL
"""

AIRPORT_NAME_COLLISIONS_SQL = """
SELECT airport_name, count(DISTINCT airport_iata) AS n_airports, list_sort(list_distinct(list(airport_iata)))
       AS airport_codes
FROM airports GROUP BY ALL HAVING count(DISTINCT airport_iata) >= 2
"""

REGISTRATION_TYPE_CONFLICTS_SQL = """
SELECT registration, list_sort(list_distinct(list(aircraft_code))) AS aircraft_codes,
       count(DISTINCT flight_id) AS flights
FROM flight_listing WHERE registration <> 'N/A' GROUP BY ALL HAVING count(DISTINCT aircraft_code) >= 2
"""

CALLSIGN_CONFLICTS_SQL = """
SELECT snapshot_id, callsign, list_sort(list_distinct(list(flight_id))) AS flight_ids
FROM flight_listing WHERE callsign IS NOT NULL AND callsign <> '' GROUP BY ALL HAVING count(DISTINCT flight_id) >= 2
"""

EMERGENCY_SQUAWK_ALERTS_SQL = """
SELECT DISTINCT ON (snapshot_id, flight_id) snapshot_id, flight_id, squawk,
       CASE squawk WHEN '7500' THEN 'unlawful_interference' WHEN '7600' THEN 'radio_failure' ELSE 'emergency' END
       AS meaning, polled_at, latitude, longitude, altitude
FROM flight_listing WHERE squawk IN ('7500', '7600', '7700')
"""

FLIGHT_LEG_SUMMARY_SQL = f"""
SELECT flight_id, min(polled_at) AS first_seen, max(polled_at) AS last_seen, count(*) AS sightings,
       count(*) FILTER (WHERE on_ground = 0) AS airborne_sightings, max(altitude) AS max_altitude,
       max(ground_speed) AS max_ground_speed,
       count(DISTINCT registration) FILTER (WHERE registration <> 'N/A') AS registrations
FROM {_ROWS} GROUP BY ALL
"""

SNAPSHOT_FLIGHT_CHANGES_SQL = """
WITH s AS (SELECT snapshot_id, lag(snapshot_id) OVER (PARTITION BY feed ORDER BY started_at, snapshot_id) AS prev
           FROM snapshots),
     k AS (SELECT DISTINCT snapshot_id, flight_id FROM flight_listing WHERE snapshot_id IN (SELECT snapshot_id FROM snapshots)),
     cur AS (SELECT s.snapshot_id, k.flight_id FROM s JOIN k USING (snapshot_id)),
     before AS (SELECT s.snapshot_id, k.flight_id FROM s JOIN k ON k.snapshot_id = s.prev)
SELECT snapshot_id, flight_id, 'appeared' AS change FROM (SELECT * FROM cur EXCEPT SELECT * FROM before)
UNION ALL
SELECT snapshot_id, flight_id, 'disappeared' FROM (SELECT * FROM before EXCEPT SELECT * FROM cur)
"""

AIRLINE_DAILY_ACTIVITY_SQL = f"""
SELECT {_DAY.format('polled_at')} AS day, airline_icao, count(DISTINCT flight_id) AS flights, count(*) AS sightings,
       count(*) FILTER (WHERE on_ground = 0) AS airborne_sightings
FROM {_ROWS} GROUP BY ALL
"""

AIRPORT_DAILY_MOVEMENTS_SQL = f"""
WITH f AS (SELECT flight_id, min(polled_at) AS first_seen, max(polled_at) AS last_seen FROM flight_listing GROUP BY ALL),
     a AS (SELECT l.flight_id, origin_airport_iata AS o, destination_airport_iata AS d
           FROM flight_listing l JOIN f ON l.flight_id = f.flight_id AND l.polled_at = f.first_seen
           QUALIFY row_number() OVER (PARTITION BY l.flight_id ORDER BY o NULLS FIRST, d NULLS FIRST) = 1),
     m AS (SELECT {_DAY.format('first_seen')} AS day, o AS airport_iata, 1 AS dep, 0 AS arr FROM f JOIN a USING (flight_id)
           UNION ALL
           SELECT {_DAY.format('last_seen')}, d, 0, 1 FROM f JOIN a USING (flight_id))
SELECT day, airport_iata, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
FROM m WHERE airport_iata IS NOT NULL AND airport_iata <> 'N/A' GROUP BY ALL
"""

ROUTE_POPULARITY_SQL = """
SELECT * FROM (
  SELECT *, CAST(rank() OVER (ORDER BY flights DESC) AS INT) AS rank FROM (
    SELECT origin_airport_iata, destination_airport_iata, count(DISTINCT flight_id) AS flights FROM flight_listing
    WHERE origin_airport_iata <> 'N/A' AND destination_airport_iata <> 'N/A' GROUP BY ALL))
WHERE rank <= 20
"""

FLEET_MIX_BY_AIRLINE_SQL = """
WITH t AS (SELECT airline_icao, count(DISTINCT flight_id) AS total FROM flight_listing GROUP BY ALL)
SELECT airline_icao, aircraft_code, count(DISTINCT registration) FILTER (WHERE registration <> 'N/A') AS aircraft,
       count(DISTINCT flight_id) AS flights, count(DISTINCT flight_id) / any_value(total) AS share
FROM flight_listing JOIN t USING (airline_icao) GROUP BY airline_icao, aircraft_code
"""

AIRCRAFT_UTILIZATION_SQL = """
SELECT registration, count(DISTINCT flight_id) AS flights, count(*) FILTER (WHERE on_ground = 0) AS airborne_sightings,
       count(DISTINCT airline_icao) AS airlines, min(polled_at) AS first_seen, max(polled_at) AS last_seen
FROM (SELECT DISTINCT ON (snapshot_id, flight_id) * FROM flight_listing WHERE registration <> 'N/A') GROUP BY ALL
"""

CRUISE_ALTITUDE_BY_TYPE_SQL = """
WITH a AS (SELECT * FROM flight_listing WHERE on_ground = 0),
     p AS (SELECT flight_id, max(altitude) AS peak FROM a GROUP BY ALL),
     c AS (SELECT DISTINCT flight_id, aircraft_code FROM a)
SELECT aircraft_code, count(*) AS flights, avg(peak) AS avg_peak_altitude, max(peak) AS max_altitude
FROM c JOIN p USING (flight_id) GROUP BY ALL
"""

BUSIEST_AIRLINE_WEEK_SQL = """
WITH c AS (SELECT airline_icao, count(DISTINCT flight_id) AS flights FROM flight_listing
           WHERE on_ground = 0 AND airline_icao <> 'N/A' GROUP BY ALL)
SELECT * FROM c WHERE flights = (SELECT max(flights) FROM c)
"""

AIRPORT_DEGREE_SQL = """
WITH e AS (SELECT origin_airport_iata AS o, destination_airport_iata AS d, flight_id FROM flight_listing
           WHERE origin_airport_iata <> 'N/A' AND destination_airport_iata <> 'N/A'
             AND origin_airport_iata <> destination_airport_iata),
     outs AS (SELECT o AS airport_iata, count(DISTINCT d) AS out_degree, count(DISTINCT flight_id) AS out_flights
              FROM e GROUP BY ALL),
     ins AS (SELECT d AS airport_iata, count(DISTINCT o) AS in_degree, count(DISTINCT flight_id) AS in_flights
             FROM e GROUP BY ALL)
SELECT airport_iata, coalesce(out_degree, 0) AS out_degree, coalesce(in_degree, 0) AS in_degree,
       coalesce(out_flights, 0) AS out_flights, coalesce(in_flights, 0) AS in_flights
FROM outs FULL JOIN ins USING (airport_iata)
"""
