"""Great-circle geometry as Spark Column expressions (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by every distance in the library.
EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Haversine distance in km between two points given in degrees.

    The haversine term ``a`` is capped at 1 so rounding never pushes ``asin``
    out of its domain; NULL and NaN inputs propagate.
    """
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    dlat = p2 - p1
    dlng = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def _usable(lat: Column, lng: Column) -> Column:
    return lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)


def usable_points(lat_array, lng_array) -> Column:
    """Trail points with both coordinates present and not NaN, in stored order.

    Latitude and longitude are paired by position; the pairing stops at the
    shorter array, and pairs holding a NULL or NaN are dropped, so a hole in
    the trail is bridged by the neighbouring points.
    """
    lat_array, lng_array = _col(lat_array), _col(lng_array)
    n = F.least(F.size(lat_array), F.size(lng_array))
    n = F.greatest(n, F.lit(0))
    pairs = F.zip_with(
        F.slice(lat_array, 1, n), F.slice(lng_array, 1, n),
        lambda a, b: F.struct(a.alias("lat"), b.alias("lng")),
    )
    return F.filter(pairs, lambda p: _usable(p["lat"], p["lng"]))


def trail_length_km(lat_array, lng_array) -> Column:
    """Sum of haversine distances between consecutive usable trail points.

    Fewer than two usable points (or a NULL trail) gives 0.0.  The sum runs in
    stored order, so reversing a trail or inserting NULL points keeps it.
    """
    pts = usable_points(lat_array, lng_array)
    m = F.greatest(F.size(pts) - 1, F.lit(0))
    legs = F.zip_with(
        F.slice(pts, 1, m), F.slice(pts, 2, m),
        lambda a, b: haversine_km(a["lat"], a["lng"], b["lat"], b["lng"]),
    )
    total = F.aggregate(legs, F.lit(0.0), lambda acc, x: acc + x)
    return F.coalesce(total, F.lit(0.0))


def unit_vector_km(lat, lng) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z in km of a point on the sphere.

    Straight-line (chord) distance never exceeds great-circle distance, so a
    cubic grid over these coordinates finds every pair within a radius without
    special cases at the poles or the antimeridian.
    """
    phi = F.radians(_col(lat))
    lam = F.radians(_col(lng))
    r = F.lit(EARTH_RADIUS_KM)
    return (r * F.cos(phi) * F.cos(lam), r * F.cos(phi) * F.sin(lam), r * F.sin(phi))
