"""Position and airport-geometry analyses of the listing.

Airports are a fixed-size reference list, so joins against it are plain
equi-joins that Spark broadcasts from its size statistics.  Neighbour
searches (nearest airport, close pairs of aircraft) never pair every row with
every candidate: positions are bucketed into grid cells, each candidate is
copied to the few cells it can reach, and only rows sharing a cell are
compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.functions.duck import haversine_sql
from aerostat.functions.geo import haversine_km, unit_vector_km
from aerostat.operators.listing import KEY, airborne, distinct_rows
from aerostat.operators.ranking import pick_per_group


def _airport_coords(airports: DataFrame, prefix: str) -> DataFrame:
    return airports.select(
        F.col("airport_iata").alias(f"{prefix}_airport_iata"),
        F.col("latitude").alias(f"{prefix}_lat"),
        F.col("longitude").alias(f"{prefix}_lng"),
    )


def _with_airports(rows: DataFrame, airports: DataFrame) -> DataFrame:
    """Rows whose origin and destination codes both match an airport, with both positions."""
    airports = (airports.select("airport_iata", "latitude", "longitude"))
    return rows.join(_airport_coords(airports, "origin"), "origin_airport_iata").join(
        _airport_coords(airports, "destination"), "destination_airport_iata"
    )


def _od_km():
    return haversine_km("origin_lat", "origin_lng", "destination_lat", "destination_lng")


def origin_destination_distance(listing: DataFrame, airports: DataFrame) -> DataFrame:
    """Great-circle distance of every flown airport pair, with its distinct flights.

    Flights are counted per pair first; only the (small) pair table meets the
    airport list.
    """
    pairs = listing.groupBy("origin_airport_iata", "destination_airport_iata").agg(
        F.countDistinct("flight_id").alias("flights")
    )
    return _with_airports(pairs, airports).select(
        "origin_airport_iata", "destination_airport_iata", "flights", _od_km().alias("od_km")
    )


def longest_od_route(listing: DataFrame, airports: DataFrame) -> DataFrame:
    """Per poll, the airborne flight whose airports are farthest apart (ties to the smallest id)."""
    rows = _with_airports(
        listing.where(airborne()).select(*KEY, "origin_airport_iata", "destination_airport_iata"), airports
    ).withColumn("od_km", _od_km())
    return pick_per_group(
        rows, ["snapshot_id"], [-F.col("od_km"), F.col("flight_id")],
        ["flight_id", "origin_airport_iata", "destination_airport_iata", "od_km"],
    )


def flight_progress(listing: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airborne listing row: route length, distance still to fly and fraction flown."""
    rows = _with_airports(
        distinct_rows(listing.where(airborne())).select(
            *KEY, "latitude", "longitude", "origin_airport_iata", "destination_airport_iata"
        ),
        airports,
    )
    od = _od_km()
    remaining = haversine_km("latitude", "longitude", "destination_lat", "destination_lng")
    return rows.select(
        *KEY,
        od.alias("od_km"),
        remaining.alias("remaining_km"),
        F.when(od != 0, 1 - remaining / od).alias("progress"),
    )


def position_grid_density(listing: DataFrame) -> DataFrame:
    """Airborne positions per one-degree cell over the week: rows, flights and polls."""
    rows = distinct_rows(listing.where(airborne()))
    return rows.groupBy(
        F.floor("latitude").cast("int").alias("cell_lat"), F.floor("longitude").cast("int").alias("cell_lng")
    ).agg(
        F.count("*").alias("positions"),
        F.countDistinct("flight_id").alias("flights"),
        F.countDistinct("snapshot_id").alias("polls"),
    )


def _cell(x, size_km: float):
    return F.floor(x / F.lit(size_km)).cast("long")


def _grid_cells(size_km: float):
    x, y, z = unit_vector_km("latitude", "longitude")
    return _cell(x, size_km), _cell(y, size_km), _cell(z, size_km)


def _neighbour_offsets():
    r = F.array(F.lit(-1), F.lit(0), F.lit(1))
    return r


def _spread_to_neighbours(df: DataFrame, size_km: float) -> DataFrame:
    """Copy each row to the 27 grid cells around its own (3 x 3 x 3 block)."""
    cx, cy, cz = _grid_cells(size_km)
    r = _neighbour_offsets()
    return (
        df.withColumn("_cx", F.explode(F.transform(r, lambda d: cx + d)))
        .withColumn("_cy", F.explode(F.transform(r, lambda d: cy + d)))
        .withColumn("_cz", F.explode(F.transform(r, lambda d: cz + d)))
    )


def _home_cell(df: DataFrame, size_km: float) -> DataFrame:
    cx, cy, cz = _grid_cells(size_km)
    return df.withColumn("_cx", cx).withColumn("_cy", cy).withColumn("_cz", cz)


CELL = ["_cx", "_cy", "_cz"]


def nearest_airport_on_ground(listing: DataFrame, airports: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """For each grounded listing row, the nearest airport within ``radius_km`` (else NULLs).

    Chord distance is never more than great-circle distance, so an airport
    within the radius always lies in one of the 27 grid cells (edge
    ``radius_km``) around the row's own cell.  Airports are copied to those
    cells (27 x a fixed-size list) and joined on the cell; ties go to the
    smallest code.
    """
    rows = distinct_rows(listing.where(F.col("on_ground") == 1)).select(*KEY, "latitude", "longitude")
    cand = (
        _spread_to_neighbours(airports.select("airport_iata", "latitude", "longitude"), radius_km).select(
            "airport_iata", F.col("latitude").alias("_alat"), F.col("longitude").alias("_alng"), *CELL
        )
    )
    near = (
        _home_cell(rows, radius_km)
        .join(cand, CELL)
        .withColumn("km", haversine_km("latitude", "longitude", "_alat", "_alng"))
        .where(F.col("km") <= radius_km)
    )
    best = pick_per_group(near, KEY, [F.col("km"), F.col("airport_iata")], ["airport_iata", "km"])
    return rows.select(*KEY).join(best, KEY, "left")


def airborne_proximity_pairs(listing: DataFrame, max_km: float = 9.26, max_feet: int = 1000) -> DataFrame:
    """Per poll, pairs of airborne flights closer than ``max_km`` and ``max_feet``.

    Positions are bucketed per poll into grid cells and altitude bands, both
    four times as wide as the limits.  One side is copied to every cell and
    band that its partners may lie in, mostly just its own, so only nearby rows
    are ever compared and the output is exactly the close pairs.  The bands
    also split the many lost positions at (0, 0).  The copies are more than
    Spark's size estimate knows of, so they are merged, never broadcast.
    """
    rows = distinct_rows(listing.where(airborne())).select(*KEY, "latitude", "longitude", "altitude")
    # A metre more, so that rounding never hides a partner at the edge of a cell.
    axes = {c: (x, 4 * max_km, max_km + 0.001) for c, x in zip(CELL, unit_vector_km("latitude", "longitude"))}
    axes["_band"] = (F.col("altitude"), 4 * max_feet, max_feet)
    a = rows.select(
        "snapshot_id", *[F.floor(x / width).alias(c) for c, (x, width, _) in axes.items()], F.col("flight_id").alias("flight_id_a"),
        F.col("latitude").alias("lat_a"), F.col("longitude").alias("lng_a"), F.col("altitude").alias("alt_a"),
    )
    b = rows
    for c, (x, width, reach) in axes.items():
        b = b.withColumn(c, F.explode(F.sequence(F.floor((x - reach) / width), F.floor((x + reach) / width))))
    b = b.select(
        "snapshot_id", *axes, F.col("flight_id").alias("flight_id_b"),
        F.col("latitude").alias("lat_b"), F.col("longitude").alias("lng_b"), F.col("altitude").alias("alt_b"),
    )
    pairs = (
        a.join(b.hint("merge"), ["snapshot_id", *axes])
        .where(F.col("flight_id_a") < F.col("flight_id_b"))
        .select(
            "snapshot_id", "flight_id_a", "flight_id_b",
            haversine_km("lat_a", "lng_a", "lat_b", "lng_b").alias("km"),
            F.abs(F.col("alt_a") - F.col("alt_b")).alias("altitude_diff"),
        )
    )
    return pairs.where((F.col("km") < max_km) & (F.col("altitude_diff") < max_feet))


def continent_flow_matrix(listing: DataFrame, airports: DataFrame) -> DataFrame:
    """Distinct flights between origin and destination continents of the airport list."""
    zones = (
        airports.select("airport_iata", F.substring_index("timezone_name", "/", 1).alias("_cont"))
    )
    o = zones.select(F.col("airport_iata").alias("origin_airport_iata"), F.col("_cont").alias("_o"))
    d = zones.select(F.col("airport_iata").alias("destination_airport_iata"), F.col("_cont").alias("_d"))
    rows = listing.select("flight_id", "origin_airport_iata", "destination_airport_iata").join(
        o, "origin_airport_iata", "left"
    ).join(d, "destination_airport_iata", "left")
    return rows.groupBy(
        F.coalesce("_o", F.lit("unknown")).alias("origin_continent"),
        F.coalesce("_d", F.lit("unknown")).alias("destination_continent"),
    ).agg(F.countDistinct("flight_id").alias("flights"))


__all__ = [
    "airborne_proximity_pairs",
    "continent_flow_matrix",
    "flight_progress",
    "longest_od_route",
    "nearest_airport_on_ground",
    "origin_destination_distance",
    "position_grid_density",
    "route_detour_factor",
]


# DuckDB statements of the position analyses; the neighbour searches are
# stated as brute-force comparisons of every candidate.
_HAV_OD = haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")
_JOIN_OD = (
    "JOIN airports a ON a.airport_iata = l.origin_airport_iata "
    "JOIN airports b ON b.airport_iata = l.destination_airport_iata"
)

ORIGIN_DESTINATION_DISTANCE_SQL = f"""
WITH l AS (SELECT origin_airport_iata, destination_airport_iata, count(DISTINCT flight_id) AS flights
           FROM flight_listing GROUP BY ALL)
SELECT l.origin_airport_iata, l.destination_airport_iata, l.flights, {_HAV_OD} AS od_km FROM l {_JOIN_OD}
"""

LONGEST_OD_ROUTE_SQL = f"""
SELECT snapshot_id, flight_id, origin_airport_iata, destination_airport_iata, od_km FROM (
  SELECT l.snapshot_id, l.flight_id, l.origin_airport_iata, l.destination_airport_iata, {_HAV_OD} AS od_km
  FROM flight_listing l {_JOIN_OD} WHERE l.on_ground = 0)
QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY od_km DESC, flight_id) = 1
"""

FLIGHT_PROGRESS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (l.snapshot_id, l.flight_id) l.snapshot_id, l.flight_id, {_HAV_OD} AS od_km,
                  {haversine_sql("l.latitude", "l.longitude", "b.latitude", "b.longitude")} AS remaining_km
           FROM flight_listing l {_JOIN_OD} WHERE l.on_ground = 0)
SELECT snapshot_id, flight_id, od_km, remaining_km, CASE WHEN od_km <> 0 THEN 1 - remaining_km / od_km END AS progress
FROM r
"""

POSITION_GRID_DENSITY_SQL = """
SELECT CAST(floor(latitude) AS INT) AS cell_lat, CAST(floor(longitude) AS INT) AS cell_lng, count(*) AS positions,
       count(DISTINCT flight_id) AS flights, count(DISTINCT snapshot_id) AS polls
FROM (SELECT DISTINCT ON (snapshot_id, flight_id) * FROM flight_listing WHERE on_ground = 0) GROUP BY ALL
"""

NEAREST_AIRPORT_ON_GROUND_SQL = f"""
WITH r AS (SELECT DISTINCT ON (snapshot_id, flight_id) snapshot_id, flight_id, latitude, longitude
           FROM flight_listing WHERE on_ground = 1),
     d AS (SELECT r.snapshot_id, r.flight_id, a.airport_iata,
                  {haversine_sql("r.latitude", "r.longitude", "a.latitude", "a.longitude")} AS km
           FROM r CROSS JOIN airports a),
     b AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY snapshot_id, flight_id ORDER BY km, airport_iata) = 1)
SELECT snapshot_id, flight_id, CASE WHEN km <= 10 THEN airport_iata END AS airport_iata,
       CASE WHEN km <= 10 THEN km END AS km
FROM b
"""

AIRBORNE_PROXIMITY_PAIRS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (snapshot_id, flight_id) snapshot_id, flight_id, latitude, longitude, altitude
           FROM flight_listing WHERE on_ground = 0)
SELECT * FROM (
  SELECT a.snapshot_id, a.flight_id AS flight_id_a, b.flight_id AS flight_id_b,
         {haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS km,
         abs(a.altitude - b.altitude) AS altitude_diff
  FROM r a JOIN r b ON a.snapshot_id = b.snapshot_id AND a.flight_id < b.flight_id)
WHERE km < 9.26 AND altitude_diff < 1000
"""

CONTINENT_FLOW_MATRIX_SQL = """
SELECT coalesce(split_part(a.timezone_name, '/', 1), 'unknown') AS origin_continent,
       coalesce(split_part(b.timezone_name, '/', 1), 'unknown') AS destination_continent,
       count(DISTINCT flight_id) AS flights
FROM flight_listing l LEFT JOIN airports a ON a.airport_iata = l.origin_airport_iata
     LEFT JOIN airports b ON b.airport_iata = l.destination_airport_iata
GROUP BY ALL
"""


def route_detour_factor(flights: DataFrame, listing: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airborne flights row: trail length against the great-circle distance between its airports.

    ``detour_factor`` is the recorded trail length over the airport-to-airport
    distance (NULL when that is 0).  Far above 1 it marks holding patterns,
    diversions or broken trails; the airports come from the listing's codes,
    so rows whose codes are not in the airport list are left out.
    """
    from aerostat.operators.replies import listed_flights
    from aerostat.operators.snapshot_analyses import route_distances

    routes = route_distances(flights).select(*KEY, "route_distance")
    codes = listed_flights(listing, ["origin_airport_iata", "destination_airport_iata"])
    rows = _with_airports(routes.join(codes, KEY), airports)
    od = _od_km()
    return rows.select(
        *KEY, "origin_airport_iata", "destination_airport_iata", "route_distance", od.alias("od_km"),
        F.when(od > 0, F.col("route_distance") / od).alias("detour_factor"),
    )


def _route_detour_factor_sql() -> str:
    from aerostat.operators.snapshot_analyses import ROUTE_DISTANCES_SQL

    return f"""
WITH r AS ({ROUTE_DISTANCES_SQL}),
     l AS (SELECT DISTINCT ON (snapshot_id, flight_id) snapshot_id, flight_id, origin_airport_iata,
                  destination_airport_iata FROM flight_listing)
SELECT r.snapshot_id, r.flight_id, l.origin_airport_iata, l.destination_airport_iata, r.route_distance,
       {_HAV_OD} AS od_km, CASE WHEN {_HAV_OD} > 0 THEN r.route_distance / {_HAV_OD} END AS detour_factor
FROM r JOIN l USING (snapshot_id, flight_id) {_JOIN_OD}
"""


ROUTE_DETOUR_FACTOR_SQL = _route_detour_factor_sql()
