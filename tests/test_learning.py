"""Learned models and approximate aggregates, checked by held-out error and exact counts."""

import math

from pyspark.sql import functions as F

from aerostat.operators import approx, learning
from aerostat.plans import jobs
from aerostat.sources import read_listing


def test_delay_model_beats_training_median(spark, sf001):
    pred = jobs.departure_delay_model(spark, sf001)
    ex = learning.delay_examples(jobs.flights(spark, sf001))
    assert pred.count() == ex.count()
    med = ex.where(~F.col("held_out")).agg(F.percentile("delay_minutes", 0.5)).first()[0]
    j = pred.join(ex.select("flight_id", "delay_minutes"), "flight_id").where("held_out")
    model_mae, median_mae = j.agg(
        F.avg(F.abs(F.col("delay_minutes") - F.col("predicted_delay_minutes"))),
        F.avg(F.abs(F.col("delay_minutes") - F.lit(med))),
    ).first()
    assert model_mae <= median_mae


def test_on_ground_accuracy(spark, sf001):
    listing = read_listing(spark, sf001)
    out = learning.on_ground_imputation(listing)
    labels = listing.dropDuplicates(["snapshot_id", "flight_id"]).select("snapshot_id", "flight_id", "on_ground")
    assert out.count() == labels.count()
    acc = (
        out.join(labels, ["snapshot_id", "flight_id"])
        .where(F.col("flight_id").endswith("f") & F.col("on_ground").isNotNull())
        .agg(F.avg((F.col("on_ground") == F.col("predicted_on_ground")).cast("double")))
        .first()[0]
    )
    assert acc >= 0.97


def test_clusters_cover_all_positions(spark, sf001):
    listing = read_listing(spark, sf001)
    out = learning.airspace_position_clusters(listing)
    n = listing.where("on_ground = 0").dropDuplicates(["snapshot_id", "flight_id"]).count()
    assert out.count() == 50
    assert out.agg(F.sum("positions")).first()[0] == n


def test_approx_distinct_within_bounds(spark, sf001):
    listing = read_listing(spark, sf001)
    got = {r.airline_icao: r.approx_aircraft for r in approx.approx_distinct_aircraft_by_airline(listing).collect()}
    exact = {
        r.airline_icao: r.n
        for r in listing.where("registration <> 'N/A'").groupBy("airline_icao")
        .agg(F.countDistinct("registration").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(1, 0.15 * n)


def test_top_routes_thresholds(spark, sf001):
    listing = read_listing(spark, sf001)
    rows = listing.where("origin_airport_iata <> 'N/A' AND destination_airport_iata <> 'N/A'")
    total = rows.count()
    exact = {
        (r.origin_airport_iata, r.destination_airport_iata): r.n
        for r in rows.groupBy("origin_airport_iata", "destination_airport_iata").agg(F.count("*").alias("n")).collect()
    }
    got = {(r.origin_airport_iata, r.destination_airport_iata): r.approx_sightings
           for r in approx.approx_top_routes(listing).collect()}
    for pair, n in exact.items():
        if n >= 0.002 * total:
            assert pair in got
        if n < 0.001 * total:
            assert pair not in got
    for pair, n in got.items():
        assert abs(n - exact[pair]) <= 0.0002 * total


def test_speed_quantiles_rank_error(spark, sf001):
    flights = jobs.flights(spark, sf001)
    out = {r.origin_airport_continent: r for r in approx.approx_speed_quantiles_by_continent(flights).collect()}
    speeds = {}
    for r in flights.where("on_ground = '0'").select(
        F.substring_index("origin_airport_timezone_name", "/", 1).alias("c"),
        F.col("ground_speed").try_cast("double").alias("s"),
    ).where("s IS NOT NULL").collect():
        speeds.setdefault(r.c, []).append(r.s)
    assert out.keys() == speeds.keys()
    for c, vals in speeds.items():
        vals.sort()
        n = len(vals)
        assert out[c].n == n
        slack = math.ceil(0.01 * n)
        for q, got in ((0.5, out[c].p50), (0.9, out[c].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(rk - target) <= slack for rk in ranks)
