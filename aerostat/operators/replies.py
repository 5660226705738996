"""Detail replies: validity, quarantine, the chosen reply per listed flight.

A reply is *valid* when its HTTP status is 200 and its body is a JSON object.
Each (snapshot_id, flight_id) may have several replies (retries and re-landed
copies); the chosen one is the valid reply with the latest ``fetched_at``,
then the largest ``fetch_id``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostat.functions import duck
from aerostat.functions import variant as V
from aerostat.sources.fetcher import MOST_ATTEMPTS

FLIGHT_KEY = ["snapshot_id", "flight_id"]


def reply_outcomes(fetches: DataFrame) -> DataFrame:
    """One row per distinct fetch_id with its ``outcome``.

    ``outcome`` is 'valid' or the quarantine reason.  The reason is computed
    before de-duplication so the shuffle carries no payload text.
    """
    reason = V.reply_reason("http_status", "payload", V.parse("payload"))
    return (
        fetches.select(
            "fetch_id", "snapshot_id", "flight_id", "fetched_at", "http_status",
            F.coalesce(reason, F.lit("valid")).alias("outcome"),
        )
        .dropDuplicates(["fetch_id"])
    )


def quarantine_bad_fetches(fetches: DataFrame) -> DataFrame:
    """Every distinct reply that cannot become a flight row, with its reason."""
    return (
        reply_outcomes(fetches)
        .where(F.col("outcome") != "valid")
        .select("fetch_id", "snapshot_id", "flight_id", "http_status", F.col("outcome").alias("reason"))
    )


def parsed_replies(fetches: DataFrame) -> DataFrame:
    """Replies with status 200, the parsed body in ``reply`` and the flag ``_valid``.

    The status test is a plain column predicate, pushed into the Parquet
    scan, so failed requests are never parsed.  Validity stays a column
    rather than a filter: a filter on it would be pushed below the
    projection and parse every body a second time.
    """
    parsed = fetches.where(F.col("http_status") == 200).withColumn("reply", V.parse("payload"))
    return parsed.withColumn("_valid", V.is_json_object("payload", "reply"))


def valid_replies(fetches: DataFrame) -> DataFrame:
    """Valid replies with the parsed body in column ``reply`` (VARIANT)."""
    return parsed_replies(fetches).where(F.col("_valid")).drop("_valid")


def chosen_replies(
    fetches: DataFrame,
    project: Callable[[Column, Column], list[Column]],
    refine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The chosen valid reply per (snapshot_id, flight_id), shaped by ``project``.

    ``project`` maps the parsed reply and its text to the columns the caller needs; it runs
    before the shuffle so bulky keys of the reply are never moved.  ``refine``
    may reshape that projection further (still before the shuffle).  The
    per-key pick is a ``row_number() == 1`` window, which Spark plans with a
    partial group limit ahead of the exchange.
    """
    shaped = parsed_replies(fetches).select(
        "snapshot_id", "flight_id", "fetch_id", "fetched_at", "_valid", *project(F.col("reply"), F.col("payload"))
    )
    if refine is not None:
        shaped = refine(shaped)
    # Valid replies sort first, so the first row of a key is its chosen reply
    # whenever it has a valid one; keys with none are dropped after the pick.
    w = Window.partitionBy(*FLIGHT_KEY).orderBy(
        F.col("_valid").desc(), F.col("fetched_at").desc(), F.col("fetch_id").desc()
    )
    picked = shaped.withColumn("_pick", F.row_number().over(w))
    return picked.where((F.col("_pick") == 1) & F.col("_valid")).drop("_pick", "_valid")


def listed_flights(listing: DataFrame, columns: list[str]) -> DataFrame:
    """One listing row per (snapshot_id, flight_id); rows sharing that key are copies."""
    return listing.select(*FLIGHT_KEY, *columns).dropDuplicates(FLIGHT_KEY)


def fetch_outcome_summary(fetches: DataFrame) -> DataFrame:
    """Per poll and outcome: requests, flights, and flights asked for more than once.

    A flight that needed retries is counted once per outcome it had; the
    number of requests per flight is taken over all its outcomes in the poll.
    """
    outcomes = reply_outcomes(fetches)
    per_flight = outcomes.groupBy("snapshot_id", "flight_id").agg(F.count("*").alias("_requests"))
    per_flight_outcome = outcomes.groupBy("snapshot_id", "flight_id", "outcome").agg(F.count("*").alias("_n"))
    return (
        per_flight_outcome.join(per_flight, FLIGHT_KEY)
        .groupBy("snapshot_id", "outcome")
        .agg(
            F.sum("_n").cast("bigint").alias("requests"),
            F.count("*").alias("flights"),
            F.count(F.when(F.col("_requests") >= 2, True)).alias("multi_request_flights"),
        )
    )


def flights_to_refetch(listing: DataFrame, fetches: DataFrame) -> DataFrame:
    """Listed flights without a valid reply in their poll, with their attempts and how the last one failed."""
    tried = reply_outcomes(fetches).groupBy(*FLIGHT_KEY).agg(
        F.count("*").alias("attempts"),
        F.max(F.struct("fetched_at", "fetch_id", "outcome")).alias("last"),
        F.max(F.col("outcome") == "valid").alias("done"),
    )
    return (
        listing.select(*FLIGHT_KEY).distinct()
        .join(tried, FLIGHT_KEY, "left")
        .where(~F.coalesce("done", F.lit(False)))
        .select(
            *FLIGHT_KEY, F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
            F.col("last.fetched_at").alias("last_attempt_at"), F.col("last.outcome").alias("last_reason"),
        )
    )


def replay_requests(listing: DataFrame, recorded: DataFrame, most_attempts: int = MOST_ATTEMPTS) -> DataFrame:
    """Every request that fetching the listed flights makes against recorded replies, with its outcome.

    ``recorded`` has one reply per (snapshot_id, flight_id, attempt), copies
    allowed.  A flight is asked for until its first valid reply, at most
    ``most_attempts`` times; later recordings are never asked for.  A listed
    flight without any recording gets one row: its first attempt, with the
    outcome 'not_recorded'.
    """
    reason = V.reply_reason("http_status", "body", V.parse("body"))
    asked = recorded.where(F.col("attempt") <= most_attempts).select(
        *FLIGHT_KEY, "attempt", "http_status", "body", F.coalesce(reason, F.lit("valid")).alias("outcome")
    )
    first_valid = asked.where("outcome = 'valid'").groupBy(*FLIGHT_KEY).agg(F.min("attempt").alias("_enough"))
    return (
        listing.select(*FLIGHT_KEY).distinct()
        .join(asked.dropDuplicates([*FLIGHT_KEY, "attempt"]), FLIGHT_KEY, "left")
        .join(first_valid, FLIGHT_KEY, "left")
        .where(F.col("_enough").isNull() | (F.col("attempt") <= F.col("_enough")))
        .drop("_enough")
        .withColumns({"attempt": F.coalesce("attempt", F.lit(1)), "outcome": F.coalesce("outcome", F.lit("not_recorded"))})
    )


def orphan_replies(listing: DataFrame, fetches: DataFrame) -> DataFrame:
    """Replies whose (snapshot_id, flight_id) has no listing row, kept for reconciliation."""
    outcomes = reply_outcomes(fetches)
    keys = listing.select(*FLIGHT_KEY)
    return (
        outcomes.join(keys, FLIGHT_KEY, "left_anti")
        .select("fetch_id", "snapshot_id", "flight_id", "fetched_at", (F.col("outcome") == "valid").alias("valid"))
    )


# Top-level keys the flights schema knows about, including the two bulky ones
# that cleaning drops.
KNOWN_REPLY_KEYS = (
    "airline_name", "aircraft_model", "origin_airport_name", "origin_airport_timezone_name",
    "origin_airport_country_code", "destination_airport_name", "destination_airport_timezone_name",
    "time_details", "trail", "aircraft_history", "aircraft_images",
)


def payload_extra_keys(fetches: DataFrame) -> DataFrame:
    """Schema drift: top-level keys of valid replies that the flights schema does not know."""
    keys = (
        valid_replies(fetches)
        .select(
            "fetch_id", "fetched_at",
            F.explode(F.map_keys(F.try_variant_get("reply", "$", "map<string,variant>"))).alias("key_name"),
        )
        .where(~F.col("key_name").isin(*KNOWN_REPLY_KEYS))
        .dropDuplicates(["fetch_id", "key_name"])
    )
    return keys.groupBy("key_name").agg(
        F.count("*").alias("replies"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def fetch_latency_by_poll(listing: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per poll: how long replies took after the flight was listed, and how many were late."""
    replies = fetches.select("fetch_id", "snapshot_id", "flight_id", "fetched_at").dropDuplicates(["fetch_id"])
    listed = listed_flights(listing, ["polled_at"])
    # Whole seconds, truncated toward zero.
    latency = ((F.unix_micros("fetched_at") - F.unix_micros("polled_at")) / F.lit(1_000_000)).cast("bigint")
    joined = replies.join(listed, FLIGHT_KEY).select("snapshot_id", latency.alias("latency_seconds"))
    return joined.groupBy("snapshot_id").agg(
        F.count("*").alias("replies"),
        F.avg("latency_seconds").alias("avg_latency_seconds"),
        F.max("latency_seconds").alias("max_latency_seconds"),
        F.count(F.when(F.col("latency_seconds") > 3600, True)).alias("late_replies"),
    )


# DuckDB statements of the reply analyses; tests compare them with the operators.
_REASON = duck.reply_reason_sql()
_VALID = duck.is_valid_reply_sql()

QUARANTINE_BAD_FETCHES_SQL = f"""
SELECT fetch_id, snapshot_id, flight_id, http_status, reason FROM (
  SELECT DISTINCT ON (fetch_id) fetch_id, snapshot_id, flight_id, http_status, {_REASON} AS reason
  FROM detail_fetches)
WHERE reason IS NOT NULL
"""

FETCH_OUTCOME_SUMMARY_SQL = f"""
WITH o AS (SELECT DISTINCT ON (fetch_id) fetch_id, snapshot_id, flight_id, coalesce({_REASON}, 'valid') AS outcome
           FROM detail_fetches),
     n AS (SELECT snapshot_id, flight_id, count(*) AS k FROM o GROUP BY ALL)
SELECT snapshot_id, outcome, count(*) AS requests, count(DISTINCT flight_id) AS flights,
       count(DISTINCT CASE WHEN n.k >= 2 THEN flight_id END) AS multi_request_flights
FROM o JOIN n USING (snapshot_id, flight_id) GROUP BY ALL
"""

PAYLOAD_EXTRA_KEYS_SQL = f"""
WITH v AS (SELECT DISTINCT ON (fetch_id) fetch_id, fetched_at, payload FROM detail_fetches WHERE {_VALID}),
     k AS (SELECT fetch_id, fetched_at, unnest(json_keys(CAST(payload AS JSON))) AS key_name FROM v)
SELECT key_name, count(DISTINCT fetch_id) AS replies, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM k WHERE key_name NOT IN ({", ".join(f"'{x}'" for x in KNOWN_REPLY_KEYS)}) GROUP BY ALL
"""

ORPHAN_REPLIES_SQL = f"""
SELECT fetch_id, snapshot_id, flight_id, fetched_at, {_VALID} AS valid
FROM (SELECT DISTINCT ON (fetch_id) * FROM detail_fetches) r
WHERE NOT EXISTS (SELECT 1 FROM flight_listing l WHERE l.snapshot_id = r.snapshot_id AND l.flight_id = r.flight_id)
"""

FETCH_LATENCY_BY_POLL_SQL = """
WITH r AS (SELECT DISTINCT ON (fetch_id) fetch_id, snapshot_id, flight_id, fetched_at FROM detail_fetches),
     l AS (SELECT DISTINCT ON (snapshot_id, flight_id) snapshot_id, flight_id, polled_at FROM flight_listing),
     j AS (SELECT snapshot_id, CAST(trunc((epoch_us(fetched_at) - epoch_us(polled_at)) / 1e6) AS BIGINT) AS lat
           FROM r JOIN l USING (snapshot_id, flight_id))
SELECT snapshot_id, count(*) AS replies, avg(lat) AS avg_latency_seconds, max(lat) AS max_latency_seconds,
       count(*) FILTER (WHERE lat > 3600) AS late_replies
FROM j GROUP BY ALL
"""
