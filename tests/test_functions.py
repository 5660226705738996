"""Column functions on small rows built here, odd values included."""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from aerostat.functions import geo, nested, text, time as T


def test_haversine_known_distances(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 1.0), (0.0, 179.5, 0.0, -179.5), (0.0, 0.0, 90.0, 90.0), (10.0, 10.0, 10.0, 10.0)],
        "a double, b double, c double, d double",
    )
    got = [r.km for r in df.select(geo.haversine_km("a", "b", "c", "d").alias("km")).collect()]
    assert got[0] == pytest.approx(111.195, abs=1e-3)
    assert got[1] == pytest.approx(111.195, abs=1e-3)
    assert got[2] == pytest.approx(10007.543, abs=1e-3)
    assert got[3] == 0.0


def test_trail_length_bridges_gaps_and_ignores_direction(spark):
    df = spark.createDataFrame(
        [
            ([0.0, None, 0.0], [0.0, 50.0, 2.0]),
            ([0.0, 0.0], [2.0, 0.0]),
            ([0.0, 0.0, 5.0], [0.0, 3.0]),
            ([], []),
            (None, None),
            ([None, None], [1.0, 2.0]),
            ([float("nan"), 0.0, 0.0], [9.0, 0.0, 1.0]),
        ],
        "lat array<double>, lng array<double>",
    )
    got = [r.km for r in df.select(geo.trail_length_km("lat", "lng").alias("km")).collect()]
    assert got[0] == pytest.approx(222.390, abs=1e-3)
    assert got[1] == pytest.approx(222.390, abs=1e-3)
    assert got[2] == pytest.approx(333.585, abs=1e-3)
    assert got[3:6] == [0.0, 0.0, 0.0]
    assert got[6] == pytest.approx(111.195, abs=1e-3)


def test_continent_manufacturer_and_known(spark):
    df = spark.createDataFrame(
        [("America/Argentina/Salta", "De Havilland Dash 8"), ("N/A", " A320"), ("None", "None"), (None, "")],
        "zone string, model string",
    )
    rows = df.select(
        text.continent("zone").alias("c"), text.manufacturer("model").alias("m"), text.is_known("zone").alias("k")
    ).collect()
    assert [(r.c, r.m, r.k) for r in rows] == [
        ("America", "De", True), ("N", "", False), ("None", "None", False), (None, "", False)
    ]


def test_calendar_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1772409600 + 3600 * 5 + 17,)], "s long").select(
            F.timestamp_seconds("s").alias("ts"), "s"
        )
        r = df.select(
            T.utc_day("ts").cast("string").alias("day"),
            F.unix_seconds(T.utc_hour_start("ts")).alias("hour"),
            T.local_hour("s", F.lit("Asia/Tokyo")).alias("tokyo"),
        ).first()
        assert r.day == "2026-03-02"
        assert r.hour == 1772409600 + 3600 * 5
        assert r.tokyo == 14
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_flatten_struct_and_collisions(spark):
    df = spark.createDataFrame(
        [Row(id=1, t=Row(a=Row(x=1, y=None), b=[1, 2]))], "id int, t struct<a: struct<x: int, y: int>, b: array<int>>"
    )
    out = nested.flatten_struct(df, "t")
    assert out.columns == ["id", "t_a_x", "t_a_y", "t_b"]
    assert out.first().t_a_x == 1
    clash = spark.createDataFrame([(1, 2)], "a_b int, c int").select(
        F.struct(F.struct(F.col("c").alias("b")).alias("a"), F.col("a_b")).alias("t")
    )
    with pytest.raises(ValueError):
        nested.flatten_struct(clash, "t", prefix="")


def test_cast_with_default(spark):
    df = spark.createDataFrame([("12",), ("12.7",), ("x",), (None,), ("-3",)], "v string")
    got = [r.n for r in df.select(nested.cast_with_default("v", "bigint", 0).alias("n")).collect()]
    # Text with a fraction is not an integer, so it takes the default like any other bad text.
    assert got == [12, 0, 0, 0, -3]
    speeds = [r.s for r in df.select(nested.cast_with_default("v", "double", float("nan")).alias("s")).collect()]
    assert speeds[:2] == [12.0, 12.7] and math.isnan(speeds[2]) and math.isnan(speeds[3])
