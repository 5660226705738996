"""Column-level functions: geometry, text keys and JSON reply reading."""

from aerostat.functions.geo import EARTH_RADIUS_KM, haversine_km, trail_length_km, usable_points
from aerostat.functions.text import as_text, continent, is_known, manufacturer

__all__ = [
    "EARTH_RADIUS_KM",
    "as_text",
    "continent",
    "haversine_km",
    "is_known",
    "manufacturer",
    "trail_length_km",
    "usable_points",
]
