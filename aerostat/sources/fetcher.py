"""Fetching flight details from the live service on the executors.

``fetch_details`` spreads the listed flights over a bounded number of
partitions (the number of concurrent clients), asks a caller-supplied client
for each flight with bounded retries, and returns one row per request in the
layout of the landed ``detail_fetches`` table.  Write the result once
(``land_fetches``): Spark may re-run a task, which repeats its requests, but
the output commit keeps exactly one attempt's rows, so every reply lands
once.

A flight is asked for until its first valid reply, at most ``MOST_ATTEMPTS``
times; the replay of recorded replies goes by the same rule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.sources.tables import FETCHES_SCHEMA

#: Requests for one flight and poll, the first one included.
MOST_ATTEMPTS = 5

# A client answers one flight id with (http_status or None on timeout, body or None).
Client = Callable[[str], tuple]


def fetch_details(
    listing: DataFrame,
    make_client: Callable[[], Client],
    concurrency: int = 8,
    max_attempts: int = MOST_ATTEMPTS,
    backoff_seconds: float = 0.5,
) -> DataFrame:
    """One request row per attempt for every distinct listed (snapshot_id, flight_id).

    ``make_client`` is called once per partition on the executor; it must be
    importable there.  At most ``concurrency`` clients run at a time, which
    caps the request rate the service sees.  A request is repeated (up to
    ``max_attempts`` in all, with exponential back-off) until its reply has
    status 200 and a JSON object as its body.
    """
    columns = FETCHES_SCHEMA.fieldNames()

    # Defined here so the whole function travels to the executors by value.
    def run(batches):
        import json as _json
        import time as _time

        import pandas as _pd
        from pyspark import TaskContext

        def valid(status, body):
            try:
                return status == 200 and isinstance(_json.loads(body), dict)
            except (TypeError, ValueError):
                return False

        ctx = TaskContext.get()
        part = (ctx.partitionId() if ctx else 0) & 0x3FF
        seq = 0
        client = make_client()
        for batch in batches:
            out = []
            for snapshot_id, flight_id in zip(batch["snapshot_id"], batch["flight_id"]):
                for attempt in range(max_attempts):
                    try:
                        status, body = client(flight_id)
                    except (TimeoutError, ConnectionError, OSError):
                        status, body = None, None
                    # Request ids are time-ordered and unique: milliseconds, partition, sequence.
                    fetch_id = (int(_time.time() * 1000) << 22) | (part << 12) | (seq & 0xFFF)
                    seq += 1
                    out.append((fetch_id, snapshot_id, flight_id, _pd.Timestamp.now(tz="UTC"), status, body))
                    if valid(status, body):
                        break
                    if attempt + 1 < max_attempts:
                        _time.sleep(backoff_seconds * (2 ** attempt))
            yield _pd.DataFrame(out, columns=columns).astype({"http_status": "Int32"})

    flights = listing.select("snapshot_id", "flight_id").distinct().repartition(concurrency, "flight_id")
    return flights.mapInPandas(run, FETCHES_SCHEMA)


def land_fetches(fetched: DataFrame, path: str) -> None:
    """Append one run of requests to the landed replies, partitioned by fetch date."""
    fetched.withColumn("fetched_date", F.to_date("fetched_at")).write.mode("append").partitionBy(
        "fetched_date"
    ).parquet(path)
