"""Readers for landed tables and the executor-side detail fetcher."""

from aerostat.sources.tables import (
    SCHEMAS,
    read_airlines,
    read_airports,
    read_fetches,
    read_listing,
    read_snapshots,
    read_table,
)

__all__ = [
    "SCHEMAS",
    "read_airlines",
    "read_airports",
    "read_fetches",
    "read_listing",
    "read_snapshots",
    "read_table",
]
