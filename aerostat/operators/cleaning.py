"""Cleaning: listing rows plus chosen replies into the flat flights table.

Each flights row holds text scalars ('None' for a missing value), one integer
column per time-detail leaf and six position-aligned trail arrays.  The bulky
``aircraft_history`` and ``aircraft_images`` keys of a reply are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostat.functions import variant as V
from aerostat.functions.text import as_text
from aerostat.operators.replies import FLIGHT_KEY, chosen_replies, listed_flights
from aerostat.session import require_checkpoint_dir

# Text keys of a reply that become string columns of the flights table.
REPLY_TEXT_KEYS = (
    "airline_name",
    "aircraft_model",
    "origin_airport_name",
    "origin_airport_timezone_name",
    "origin_airport_country_code",
    "destination_airport_name",
    "destination_airport_timezone_name",
)

# Time-detail leaves (group, leaf) that become time_details_<group>_<leaf>.
TIME_DETAIL_LEAVES = (
    ("scheduled", "departure"),
    ("scheduled", "arrival"),
    ("real", "departure"),
    ("real", "arrival"),
    ("estimated", "departure"),
    ("estimated", "arrival"),
    ("other", "eta"),
    ("other", "updated"),
    ("historical", "flighttime"),
    ("historical", "delay"),
)

# Keys of a trail point and the Spark type of their array column.
TRAIL_KEYS = (
    ("lat", "double"),
    ("lng", "double"),
    ("alt", "bigint"),
    ("hd", "bigint"),
    ("spd", "bigint"),
    ("ts", "bigint"),
)

# Listing columns carried into the flights table as text.
LISTING_TEXT_COLUMNS = ("on_ground", "ground_speed", "airline_icao")

TIME_COLUMNS = tuple(f"time_details_{g}_{leaf}" for g, leaf in TIME_DETAIL_LEAVES)
TRAIL_COLUMNS = tuple(f"trail_{k}" for k, _ in TRAIL_KEYS)
FLIGHT_COLUMNS = (
    "snapshot_id", "flight_id", "fetch_id", *LISTING_TEXT_COLUMNS, *REPLY_TEXT_KEYS, *TIME_COLUMNS, *TRAIL_COLUMNS,
)


def trail_points_of(reply: Column) -> Column:
    """The reply's trail as ``array<variant>``; NULL when missing, null or not an array."""
    return F.try_variant_get(reply, "$['trail']", "array<variant>")


# The trail read straight from the reply text with a declared schema.  Every
# key is read as double (a JSON integer, fraction or exponent alike) and cast
# afterwards; strings, booleans, objects and arrays come back NULL, and quoted
# "NaN"/"Infinity" are refused like any other string.
_TRAIL_TEXT_SCHEMA = "struct<trail: array<struct<" + ", ".join(f"{k}: double" for k, _ in TRAIL_KEYS) + ">>>"
_TRAIL_TEXT_OPTIONS = {"allowNonNumericNumbers": "false"}


def trail_sources(reply: Column, payload: Column) -> list[Column]:
    """The trail read two ways, as columns ``_trail_typed`` and ``_trail_loose``.

    ``_trail_typed`` comes from the declared-schema JSON reader, one pass over
    the text; it is NULL when an element is not an object (or there is no
    array).  ``_trail_loose`` is the parsed reply, whose VARIANT trail is read
    only for those rows.
    """
    typed = F.from_json(payload, _TRAIL_TEXT_SCHEMA, _TRAIL_TEXT_OPTIONS)["trail"]
    return [typed.alias("_trail_typed"), reply.alias("_trail_loose")]


_POINT_TYPE = "struct<" + ", ".join(f"{k}: {t}" for k, t in TRAIL_KEYS) + ">"


def trail_arrays(df: DataFrame) -> DataFrame:
    """Replace the two trail sources of ``df`` by the six ``trail_<key>`` arrays.

    The points are first built as one ``array<struct>`` (from the typed
    reader when it succeeded, else from the VARIANT trail, else empty) and
    the six arrays are its fields.  Kept as its own projection so the point
    array is computed once per row and shared by the six columns.
    """
    fast = ", ".join(
        f"'{k}', " + (f"p.{k}" if t == "double" else f"try_cast(p.{k} AS {t})") for k, t in TRAIL_KEYS
    )
    slow = ", ".join(f"'{k}', " + V.number_or_null_sql("p", V.path_sql(k), t) for k, t in TRAIL_KEYS)
    # A double holds integers exactly up to 2^53; trails with larger ones are read through VARIANT.
    inexact = "coalesce(greatest(" + ", ".join(f"abs(p.{k})" for k, t in TRAIL_KEYS if t == "bigint") + ") >= 9007199254740992, false)"
    loose = "try_variant_get(_trail_loose, '$[\"trail\"]', 'array<variant>')"
    points = (
        f"CASE WHEN _trail_typed IS NOT NULL AND NOT exists(_trail_typed, p -> {inexact}) THEN transform(_trail_typed, p -> named_struct({fast})) "
        f"WHEN {loose} IS NOT NULL THEN transform({loose}, p -> named_struct({slow})) "
        f"ELSE CAST(array() AS array<{_POINT_TYPE}>) END"
    )
    others = [c for c in df.columns if c not in ("_trail_typed", "_trail_loose")]
    shaped = df.select(*others, F.expr(points).alias("_points"))
    return shaped.select(*others, *[F.col("_points")[k].alias(f"trail_{k}") for k, _ in TRAIL_KEYS])


def reply_columns(reply: Column, payload: Column) -> list[Column]:
    """The typed flight columns read from one parsed reply and its text (trail still as sources).

    ``reply`` and ``payload`` must be the columns named ``reply`` and
    ``payload``; the columns are written as SQL expressions so a wide
    projection costs one parse per column.
    """
    cols = [F.expr(V.text_sql("reply", V.path_sql(k))).alias(k) for k in REPLY_TEXT_KEYS]
    for group, leaf in TIME_DETAIL_LEAVES:
        path = V.path_sql("time_details", group, leaf)
        cols.append(F.expr(V.integer_or_zero_sql("reply", path)).alias(f"time_details_{group}_{leaf}"))
    return cols + trail_sources(reply, payload)


def _listing_side(listing: DataFrame) -> DataFrame:
    flights = listed_flights(listing, list(LISTING_TEXT_COLUMNS))
    return flights.select(*FLIGHT_KEY, *[as_text(c).alias(c) for c in LISTING_TEXT_COLUMNS])


def clean_flight_records(listing: DataFrame, fetches: DataFrame) -> DataFrame:
    """The flights table: one row per listed (snapshot_id, flight_id) with a chosen reply.

    Listed flights without a valid reply, and replies for flights that were
    never listed, produce no row.  Both sides are partitioned on the flight
    key, so the join reuses the partitioning of the reply pick.
    """
    replies = chosen_replies(fetches, reply_columns, trail_arrays).drop("fetched_at")
    return replies.join(_listing_side(listing), FLIGHT_KEY, "inner").select(*FLIGHT_COLUMNS)


#: Levels below ``time_details`` that one projection walks.
LEVELS = 6


def _detail_items(text_map: str, value_map: str, path: str, pos: str) -> str:
    """SQL for the entries of one object as ``array<struct<path, pos, node, text>>``, from its text and its VARIANT read as maps.

    The text gives the keys in the order the payload lists them, the VARIANT
    gives each value with its JSON type.
    """
    return (
        f"transform(map_entries({text_map}), (e, i) -> named_struct("
        f"'path', {path}, 'pos', {pos}, 'node', element_at({value_map}, e.key), 'text', e.value))"
    )


def _is_object(node: str) -> str:
    return f"coalesce(startswith(schema_of_variant({node}), 'OBJECT'), false)"


#: SQL for the entries right below ``time_details``, from the columns ``reply`` (VARIANT) and ``payload`` (text).
TOP_DETAILS_SQL = _detail_items(
    "from_json(get_json_object(payload, '$.time_details'), 'map<string,string>')",
    "try_variant_get(reply, '$[\"time_details\"]', 'map<string,variant>')",
    "e.key", "array(i)",
)


def deeper_details_sql(details: str, levels: int) -> str:
    """SQL replacing the objects in ``details`` by their entries, ``levels`` times.

    ``pos`` lists the key positions along the path, so of two paths that join
    to the same name, the one later in the payload has the greater ``pos``.
    """
    children = _detail_items("from_json(x.text, 'map<string,string>')", "try_variant_get(x.node, '$', 'map<string,variant>')", "concat(x.path, '_', e.key)", "concat(x.pos, array(i))")
    for _ in range(levels):
        details = f"flatten(transform({details}, x -> CASE WHEN {_is_object('x.node')} THEN {children} ELSE array(x) END))"
    return details


def time_detail_depth(fetches: DataFrame) -> int:
    """The most objects that lie in each other below ``time_details`` in any reply; braces inside strings don't count."""
    # Escaped characters go first, so that the next quote always ends the string.
    text = F.replace(F.replace(F.get_json_object("payload", "$.time_details"), F.lit("\\\\"), F.lit("")), F.lit('\\"'), F.lit(""))
    braces = F.regexp_replace(F.regexp_replace(text, '"[^"]*"', ""), "[^{}]", "")
    depth = F.aggregate(
        F.split(braces, ""),
        F.struct(F.lit(0).alias("at"), F.lit(0).alias("most")),
        lambda acc, c: F.struct(
            (acc.at + F.when(c == "{", 1).when(c == "}", -1).otherwise(0)).alias("at"), F.greatest(acc.most, acc.at + F.when(c == "{", 1).otherwise(0)).alias("most")
        ),
        lambda acc: acc.most,
    )
    return fetches.where("http_status = 200").agg(F.max(depth)).first()[0] or 1


def latest_paths_sql(leaves: str) -> str:
    """SQL keeping, of the leaves in column ``leaves`` that share a path, the one latest in the payload."""
    return f"filter({leaves}, x -> NOT exists({leaves}, y -> y.path = x.path AND y.pos > x.pos))"


def time_details_long(listing: DataFrame, fetches: DataFrame) -> DataFrame:
    """Chosen replies' time details unpivoted: one row per leaf path with its integer value.

    The path joins the keys below ``time_details`` with '_'; when two paths
    join to the same name, the later one in the payload wins.
    """

    depth = time_detail_depth(fetches)
    first = min(depth, LEVELS)

    def project(reply: Column, payload: Column) -> list[Column]:
        return [F.expr(deeper_details_sql(TOP_DETAILS_SQL, first - 1)).alias("_details")]

    listed = listing.select(*FLIGHT_KEY).distinct()
    chosen = chosen_replies(fetches, project).join(listed, FLIGHT_KEY, "left_semi").select(*FLIGHT_KEY, "_details")
    if depth > first:
        require_checkpoint_dir(fetches.sparkSession)
    # Deeper replies are rare; each further step starts from a written table, so no plan grows with the depth.
    for done in range(first, depth, LEVELS):
        chosen = chosen.checkpoint().withColumn("_details", F.expr(deeper_details_sql("_details", min(LEVELS, depth - done))))
    # Projections of their own, so the leaves are built once and only read after that.
    leaves = chosen.withColumn("_all", F.expr(f"filter(_details, x -> NOT {_is_object('x.node')})")).withColumn("_leaves", F.expr(latest_paths_sql("_all")))
    return (
        leaves.select(*FLIGHT_KEY, F.explode("_leaves").alias("leaf"))
        .select(*FLIGHT_KEY, F.col("leaf.path").alias("path"), V.integer_or_zero(F.col("leaf.node")).alias("value"))
    )


def trail_points(listing: DataFrame, fetches: DataFrame) -> DataFrame:
    """Chosen replies' trails exploded: one row per point with its stored position."""
    flights = clean_flight_records(listing, fetches)
    zipped = F.arrays_zip(*[F.col(c) for c in TRAIL_COLUMNS])
    return flights.select(*FLIGHT_KEY, F.posexplode(zipped).alias("pos", "p")).select(
        *FLIGHT_KEY,
        F.col("pos").cast("int").alias("pos"),
        *[F.col("p")[c].alias(k) for c, (k, _) in zip(TRAIL_COLUMNS, TRAIL_KEYS)],
    ).select(*FLIGHT_KEY, "pos", "lat", "lng", "alt", "spd", "ts", "hd")


def _duck_int(path: str) -> str:
    j = f"json_extract(j, '{path}')"
    return (
        f"CASE json_type(j, '{path}') WHEN 'BIGINT' THEN CAST({j} AS BIGINT) "
        f"WHEN 'UBIGINT' THEN TRY_CAST({j} AS BIGINT) "
        f"WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST({j} AS DOUBLE)) AS BIGINT) "
        f"WHEN 'BOOLEAN' THEN CASE WHEN CAST({j} AS BOOLEAN) THEN 1 ELSE 0 END ELSE 0 END"
    )


def _duck_trail(key: str, spark_type: str) -> str:
    duck_type = "DOUBLE" if spark_type == "double" else "BIGINT"
    value = f"CAST(json_extract(p, '$.{key}') AS DOUBLE)"
    if duck_type == "BIGINT":
        value = f"TRY_CAST(trunc({value}) AS BIGINT)"
    return (
        f"CASE WHEN json_type(j, '$.trail') = 'ARRAY' THEN "
        f"CAST(list_transform(CAST(json_extract(j, '$.trail') AS JSON[]), lambda p: "
        f"CASE WHEN json_type(p, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {value} END) AS {duck_type}[]) "
        f"ELSE CAST([] AS {duck_type}[]) END AS trail_{key}"
    )


# DuckDB statement of the flights table over the landed tables, written with
# JSON text functions instead of VARIANT; tests compare the two.
CLEAN_FLIGHT_RECORDS_SQL = (
    """
WITH valid AS (
  SELECT fetch_id, snapshot_id, flight_id, fetched_at, CAST(payload AS JSON) AS j
  FROM detail_fetches
  WHERE http_status = 200 AND json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
), chosen AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, flight_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), listed AS (
  SELECT DISTINCT ON (snapshot_id, flight_id) snapshot_id, flight_id,
         coalesce(CAST(on_ground AS VARCHAR), 'None') AS on_ground,
         coalesce(CAST(ground_speed AS VARCHAR), 'None') AS ground_speed,
         coalesce(airline_icao, 'None') AS airline_icao
  FROM flight_listing
)
SELECT c.snapshot_id, c.flight_id, c.fetch_id, l.on_ground, l.ground_speed, l.airline_icao, """
    + ", ".join(f"coalesce(json_extract_string(j, '$.{k}'), 'None') AS {k}" for k in REPLY_TEXT_KEYS)
    + ", "
    + ", ".join(
        _duck_int(f"$.time_details.{g}.{leaf}") + f" AS time_details_{g}_{leaf}" for g, leaf in TIME_DETAIL_LEAVES
    )
    + ", "
    + ", ".join(_duck_trail(k, t) for k, t in TRAIL_KEYS)
    + "\nFROM chosen c JOIN listed l USING (snapshot_id, flight_id)\n"
)
