"""Approximate aggregates that stay cheap on every poll at any scale.

Each result is a single aggregation with map-side partial state: a
HyperLogLog++ sketch per group for distinct counts and a quantile summary per
group for percentiles, so the shuffle carries one small sketch per group and
task, never the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.functions.text import continent


def approx_distinct_aircraft_by_airline(listing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per airline, an approximate count of distinct registrations (HyperLogLog++)."""
    return (
        listing.where(F.col("registration") != "N/A")
        .groupBy("airline_icao")
        .agg(F.approx_count_distinct("registration", rsd).alias("approx_aircraft"))
    )


def approx_speed_quantiles_by_continent(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile ground speed of airborne flights per origin continent.

    ``percentile_approx`` returns values of the group whose rank is within
    1/accuracy of n of the requested rank.
    """
    speeds = flights.where(F.col("on_ground") == "0").select(
        continent("origin_airport_timezone_name").alias("origin_airport_continent"),
        F.col("ground_speed").try_cast("double").alias("_speed"),
    ).where(F.col("_speed").isNotNull())
    q = F.percentile_approx("_speed", [0.5, 0.9], accuracy)
    return speeds.groupBy("origin_airport_continent").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "origin_airport_continent", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_top_routes(listing: DataFrame, share: float = 0.002) -> DataFrame:
    """Heavy-hitter airport pairs: every ordered pair with at least ``share`` of all sightings.

    Pairs of codes are bounded by the airport universe, so per-pair counts
    with partial aggregation cost no more than a sketch and are exact; the
    total is a one-row aggregate joined on a constant key.
    """
    rows = listing.where(
        (F.col("origin_airport_iata") != "N/A") & (F.col("destination_airport_iata") != "N/A")
    )
    pairs = rows.groupBy("origin_airport_iata", "destination_airport_iata").agg(
        F.count("*").alias("approx_sightings")
    )
    total = rows.agg(F.count("*").alias("_t")).withColumn("_one", F.lit(1))
    return (
        pairs.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .where(F.col("approx_sightings") >= F.lit(share) * F.col("_t"))
        .select("origin_airport_iata", "destination_airport_iata", "approx_sightings")
    )
