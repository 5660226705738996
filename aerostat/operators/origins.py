"""Departure airports of flights that were listed without one.

A flight's track usually starts near its departure airport, but polls often
see it only later.  Among the airports near the first recorded point, the one
is chosen that flights like this one left most often: of the same airline, to
the same destination, and by how near it is.  The chances are counted on
flights whose origin is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.functions.geo import haversine_km, unit_vector_km
from aerostat.operators.ranking import pick_per_group
from aerostat.session import require_checkpoint_dir

#: Airports compared for each flight, the nearest first.
CANDIDATES = 5


def nearest_airports(points: DataFrame, airports: DataFrame, most: int = CANDIDATES) -> DataFrame:
    """``points`` (with ``lat`` and ``lng``) with a last column ``near``: the nearest airports as structs ``km, airport_iata``.

    The reference list has one row per airport of the world, a few thousand at
    most, so each task looks through it whole, one array for all its points.
    """
    place = ["airport_iata", "latitude", "longitude"]
    corner = [c.alias(k) for k, c in zip("xyz", unit_vector_km("latitude", "longitude"))]
    every = airports.select(*place, *corner).agg(F.collect_list(F.struct(*place, "x", "y", "z")).alias("_airports"))
    here = [c.alias(f"_{k}") for k, c in zip("xyz", unit_vector_km("lat", "lng"))]
    # The smaller the angle at the Earth's centre, the greater the product; exact distances are worked out for the nearest only.
    away = lambda a: -(F.col("_x") * a["x"] + F.col("_y") * a["y"] + F.col("_z") * a["z"])
    ranked = F.slice(F.array_sort(F.transform("_airports", lambda a: F.struct(away(a).alias("away"), *[a[c].alias(c) for c in place]))), 1, most)
    exact = F.transform("_ranked", lambda a: F.struct(haversine_km("lat", "lng", a["latitude"], a["longitude"]).alias("km"), a["airport_iata"].alias("airport_iata")))
    paired = points.select("*", *here).crossJoin(F.broadcast(every)).withColumn("_ranked", ranked)
    return paired.select(*points.columns, F.array_sort(exact).alias("near"))


def infer_origins(facts: DataFrame, tracks: DataFrame, airports: DataFrame) -> DataFrame:
    """Rows ``flight_id, origin_airport_iata, held_out, predicted_origin`` for every flight with a track.

    Flights from airports of the list are examples, except that those whose id
    ends in 0 or 1 are held out.  On the examples it is counted how often the
    origin is the nearest, second nearest, ... candidate at which distance (told
    apart by doubling steps), and
    how often airlines leave from it and flights to a destination come from
    it.  A candidate's score is the product of these shares.  The scores are
    used only if they name more examples' origins than the nearest airport
    does, counting each example without itself; otherwise the nearest airport
    is given.
    """
    starts = tracks.where("seq = 1").select("flight_id", "lat", "lng")
    flights = facts.select("flight_id", "origin_airport_iata", "airline_icao", "destination_airport_iata").join(starts, "flight_id")
    listed = airports.select(F.col("airport_iata").alias("origin_airport_iata"), F.lit(True).alias("_listed"))
    flights = flights.join(listed, "origin_airport_iata", "left").withColumn("_known", F.coalesce("_listed", F.lit(False)))
    aside = F.col("_known") & F.substring("flight_id", -1, 1).isin("0", "1")
    flights = nearest_airports(flights.withColumn("held_out", aside).drop("_listed"), airports)

    options = flights.select("*", F.posexplode("near").alias("place", "option")).select(
        "flight_id", "origin_airport_iata", "held_out", "_known", "airline_icao", "destination_airport_iata", "place",
        F.col("option.airport_iata").alias("airport"), F.floor(F.log2(F.col("option.km") + 1)).alias("reach"),
    )
    learns = F.col("_known") & ~F.col("held_out")
    right = (learns & (F.col("airport") == F.col("origin_airport_iata"))).cast("long")
    require_checkpoint_dir(facts.sparkSession)
    options = options.withColumns({"_learns": learns.cast("long"), "_right": right}).checkpoint()

    def share(keys: list[str], name: str) -> DataFrame:
        return options.groupBy(*keys).agg(F.sum("_right").alias(f"{name}_right"), F.sum("_learns").alias(f"{name}_all"))

    scored = options
    for name, keys in {"by_place": ["place", "reach"], "by_airline": ["airport", "airline_icao"], "by_destination": ["airport", "destination_airport_iata"]}.items():
        counts = share(keys, name).select(*[F.col(k).alias(f"_{k}") for k in keys], f"{name}_right", f"{name}_all")
        same = None
        for k in keys:
            same = F.col(k).eqNullSafe(F.col(f"_{k}")) if same is None else same & F.col(k).eqNullSafe(F.col(f"_{k}"))
        scored = scored.join(counts, same).drop(*[f"_{k}" for k in keys])
        # An example never counts itself; one even guess keeps unseen combinations possible.
        scored = scored.withColumn(name, (F.col(f"{name}_right") - F.col("_right") + 0.2) / (F.col(f"{name}_all") - F.col("_learns") + 1))
    scored = scored.withColumn("_score", F.col("by_place") * F.col("by_airline") * F.col("by_destination"))
    best = pick_per_group(
        scored, ["flight_id"], [-F.col("_score"), F.col("place")], ["airport", "origin_airport_iata", "held_out", "_learns"],
        extra=[F.min_by("airport", "place").alias("nearest")],
    )
    named = [(F.col(c) == F.col("origin_airport_iata")).cast("int") for c in ("airport", "nearest")]
    gain = best.agg(F.sum(F.when(F.col("_learns") == 1, named[0] - named[1])).alias("_gain"))
    return best.crossJoin(F.broadcast(gain)).select(
        "flight_id", "origin_airport_iata", "held_out", F.when(F.col("_gain") > 0, F.col("airport")).otherwise(F.col("nearest")).alias("predicted_origin")
    )
