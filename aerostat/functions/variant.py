"""Reading raw JSON replies with Spark's VARIANT type.

The cleaning rules depend on the JSON type of each value (a JSON integer is
kept but the string "12" is not), which text extraction would lose.  A
VARIANT keeps the type, and every helper here stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON may be surrounded by these white-space characters.
_OBJECT_START = r"^[ \t\n\r]*\{"
_END = "end-of-reply"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(payload) -> Column:
    """The reply text as a VARIANT, or NULL when it is not JSON as a whole.

    An object may repeat a key; its last value counts.  Spark's parser allows
    that only by a session setting, which is switched on here.

    The JSON reader stops after the first value, so anything could follow it.
    The text is therefore read as the first of two array elements; only if
    nothing else follows it, the second is the end mark.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    marked = F.try_parse_json(F.concat(F.lit("["), _col(payload), F.lit(f',"{_END}"]')))
    # The one-element array names the parsed value, so the text is parsed once.
    return F.get(
        F.transform(
            F.array(marked),
            lambda x: F.when(F.try_variant_get(x, "$[1]", "string") == _END, F.try_variant_get(x, "$[0]", "variant")),
        ),
        F.lit(0),
    )


def is_json_object(payload, parsed) -> Column:
    """True when ``payload`` is a JSON document whose top value is an object."""
    return _col(parsed).isNotNull() & _col(payload).rlike(_OBJECT_START)


def reply_reason(http_status, payload, parsed) -> Column:
    """Why a reply cannot become a flight row, or NULL when it is valid.

    The first rule that applies wins: 'timeout' (no status), 'http_error'
    (status other than 200), 'not_json' (empty, NULL or unparsable body) and
    'not_object' (JSON whose top value is not an object).
    """
    status, payload, parsed = _col(http_status), _col(payload), _col(parsed)
    return (
        F.when(status.isNull(), F.lit("timeout"))
        .when(status != 200, F.lit("http_error"))
        .when(parsed.isNull(), F.lit("not_json"))
        .when(~payload.rlike(_OBJECT_START), F.lit("not_object"))
    )


def field(v, key: str) -> Column:
    """The VARIANT value of ``key`` in object ``v`` (NULL when absent)."""
    return F.try_variant_get(_col(v), f"$['{key}']", "variant")


def _as(v, spark_type: str) -> Column:
    return F.try_variant_get(_col(v), "$", spark_type)


def is_string(v) -> Column:
    """True for JSON strings: only a string converts to binary."""
    return _as(v, "binary").isNotNull()


def is_number(v) -> Column:
    """True for JSON numbers (integers, decimals and doubles), without building a schema.

    Strings are excluded by ``is_string``.  Of the rest, only numbers and
    booleans convert to float, and only numbers convert to a timestamp
    (seconds since the epoch); a number too large for a timestamp is told
    apart from a boolean by its magnitude.
    """
    v = _col(v)
    f = _as(v, "double")
    return ~is_string(v) & f.isNotNull() & (_as(v, "timestamp").isNotNull() | (F.abs(f) > 1.0e12))


def integer_or_zero(v) -> Column:
    """Integer reading of a JSON value, 0 when it has none.

    Integers are kept, fractions truncate toward zero, true is 1 and false 0;
    strings, null, arrays, objects and absent values give 0.
    """
    v = _col(v)
    return F.when(is_string(v), F.lit(0).cast("bigint")).otherwise(F.coalesce(_as(v, "bigint"), F.lit(0).cast("bigint")))


def number_or_null(v, spark_type: str) -> Column:
    """A JSON number cast to ``spark_type``; NULL for anything that is not a number."""
    v = _col(v)
    return F.when(is_number(v), _as(v, spark_type))


# The same rules as SQL text, for building wide projections with one
# expression parse per column instead of many small Column calls.

def path_sql(*keys: str) -> str:
    """A VARIANT path literal selecting nested object keys."""
    return "'$" + "".join(f"[\"{k}\"]" for k in keys) + "'"


def text_sql(v: str, path: str, null_text: str = "None") -> str:
    """A JSON value as text.

    Strings stay as they are, and null or an absent value gives ``null_text``.
    Booleans are 'True' and 'False', whole numbers their digits, and numbers
    written with a fraction or exponent the shortest decimal with at least one
    digit after the point.  Arrays and objects are JSON text.
    """
    value, kind = f"try_variant_get({v}, {path}, 'string')", f"schema_of_variant(try_variant_get({v}, {path}, 'variant'))"
    # A fraction of zero is dropped on parsing; whole numbers of so few digits have a type of their own.
    whole = f"{kind} RLIKE '^DECIMAL[(]1?[0-9],0[)]$'"
    # Exponents are written out while the decimal type has room for the digits.
    plain = f"regexp_replace(CAST(try_cast({value} AS DECIMAL(38, 15)) AS STRING), '(?<=[.][0-9]{{1,20}})0+$', '')"
    written_out = f"{value} LIKE '%E%' AND abs(try_variant_get({v}, {path}, 'double')) BETWEEN 1e-7 AND 1e22"
    return (
        f"CASE WHEN try_variant_get({v}, {path}, 'binary') IS NOT NULL THEN {value} "
        f"WHEN {value} IS NULL THEN '{null_text}' "
        f"WHEN {kind} = 'BOOLEAN' THEN initcap({value}) "
        f"WHEN {whole} THEN concat({value}, '.0') "
        f"WHEN {kind} = 'DOUBLE' AND {written_out} THEN {plain} "
        f"ELSE {value} END"
    )


def integer_or_zero_sql(v: str, path: str = "'$'") -> str:
    return (
        f"CASE WHEN try_variant_get({v}, {path}, 'binary') IS NOT NULL THEN CAST(0 AS BIGINT) "
        f"ELSE coalesce(try_variant_get({v}, {path}, 'bigint'), CAST(0 AS BIGINT)) END"
    )


def number_or_null_sql(v: str, path: str, spark_type: str) -> str:
    d = f"try_variant_get({v}, {path}, 'double')"
    is_number = (
        f"try_variant_get({v}, {path}, 'binary') IS NULL AND {d} IS NOT NULL "
        f"AND (try_variant_get({v}, {path}, 'timestamp') IS NOT NULL OR abs({d}) > 1.0E12)"
    )
    return f"CASE WHEN {is_number} THEN try_variant_get({v}, {path}, '{spark_type}') END"
