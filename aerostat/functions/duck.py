"""SQL text fragments shared by the DuckDB statements the tests compare against."""

from __future__ import annotations


def haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Haversine km as DuckDB SQL, with the haversine term capped at 1."""
    a = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin((radians({lng2}) - radians({lng1})) / 2), 2))"
    )
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)))"


def continent_sql(zone: str) -> str:
    return f"split_part({zone}, '/', 1)"


def known_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN ('', 'N/A', 'None'))"


def reply_reason_sql() -> str:
    """The quarantine reason of a reply row, or NULL when it is valid (DuckDB SQL)."""
    return (
        "CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'http_error' "
        "WHEN json_type(TRY_CAST(payload AS JSON)) IS NULL AND NOT coalesce(json_valid(payload), false) "
        "THEN 'not_json' WHEN coalesce(json_type(TRY_CAST(payload AS JSON)), 'NULL') <> 'OBJECT' "
        "THEN 'not_object' END"
    )


def is_valid_reply_sql() -> str:
    return "(http_status = 200 AND coalesce(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT', false))"
