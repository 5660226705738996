"""Invariants checked on many generated rows at once (one Spark job per property)."""

import random

import pytest
from pyspark.sql import functions as F

from aerostat.functions import geo
from aerostat.operators import snapshot_analyses as S
from aerostat.plans import jobs


def _trails(n=300, seed=7):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        k = rnd.randint(0, 12)
        lat = [rnd.uniform(-90, 90) for _ in range(k)]
        lng = [rnd.uniform(-180, 180) for _ in range(k)]
        # Points with a missing coordinate, inserted at random places.
        holes_lat, holes_lng = list(lat), list(lng)
        for _ in range(rnd.randint(0, 3)):
            at = rnd.randint(0, len(holes_lat))
            holes_lat.insert(at, None if rnd.random() < 0.5 else rnd.uniform(-90, 90))
            holes_lng.insert(at, None if holes_lat[at] is not None else rnd.uniform(-180, 180))
        rows.append((lat, lng, lat[::-1], lng[::-1], holes_lat, holes_lng))
    return rows


@pytest.fixture(scope="module")
def trails(spark):
    schema = ", ".join(f"{c} array<double>" for c in ("lat", "lng", "rlat", "rlng", "hlat", "hlng"))
    return spark.createDataFrame(_trails(), schema)


def test_reversal_and_null_points_keep_length(trails):
    out = trails.select(
        geo.trail_length_km("lat", "lng").alias("a"),
        geo.trail_length_km("rlat", "rlng").alias("b"),
        geo.trail_length_km("hlat", "hlng").alias("c"),
    ).collect()
    for r in out:
        assert r.a == pytest.approx(r.b, rel=1e-9, abs=1e-9)
        assert r.a == pytest.approx(r.c, rel=1e-9, abs=1e-9)
        assert r.a >= 0


def test_distance_is_symmetric_and_bounded(spark):
    rnd = random.Random(11)
    pts = [tuple(rnd.uniform(-90, 90) if i % 2 == 0 else rnd.uniform(-180, 180) for i in range(4)) for _ in range(500)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    out = df.select(
        geo.haversine_km("a", "b", "c", "d").alias("x"), geo.haversine_km("c", "d", "a", "b").alias("y")
    ).collect()
    for r in out:
        assert r.x == pytest.approx(r.y, rel=1e-12, abs=1e-9)
        assert 0 <= r.x <= 3.141592653589793 * 6371.0 + 1e-6


def test_imbalances_sum_to_zero_when_names_are_known(spark, sf001):
    flights = jobs.flights(spark, sf001).where(
        ~F.col("origin_airport_name").isin("", "N/A", "None") & ~F.col("destination_airport_name").isin("", "N/A", "None")
    )
    flows = S._airport_flows(flights, known_only=True)
    sums = flows.groupBy("snapshot_id").agg(F.sum("flights_inout_difference").alias("s")).collect()
    assert sums and all(r.s == 0 for r in sums)


def test_repartitioning_changes_nothing(spark, sf001):
    flights = jobs.flights(spark, sf001)
    a = sorted(S.model_counts(flights).collect())
    b = sorted(S.model_counts(flights.repartition(3, "aircraft_model")).collect())
    c = sorted(S.model_counts(flights.repartition(17)).collect())
    assert a == b == c
