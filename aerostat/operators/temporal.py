"""Operators along time: as-of join, most intervals open at once, and events in the time before each event.

None of them pairs rows with all rows of the same key.  The as-of join and the
sweep sort both kinds of rows into one order; the trailing count cuts time into
buckets, so that even a key with a large share of all rows is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], left_time: str, right_time: str, tie_break: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """``left`` with a last column ``asof``: a struct of the latest row of ``right`` with an equal key that isn't later.

    The struct holds ``right_time`` and ``columns``; of rows with the same
    time, the one with the greatest ``tie_break`` counts.  It is null where
    there is none.  Rows of ``left`` stay as they are, repeats and rows with a
    null key or time included; these find nothing.

    Both tables move once, by key, and each task reads its rows in order of
    time, remembering only the last row of ``right``.
    """
    row = F.struct(*left.columns)
    seen = F.struct(right_time, *columns)
    no_row, no_seen = (F.lit(None).cast(df.select(x.alias("x")).schema["x"].dataType) for df, x in ((left, row), (right, seen)))
    rank = [F.col(c).alias(f"_rank{k}") for k, c in enumerate(tie_break)]
    no_rank = [F.lit(None).cast(right.schema[c].dataType).alias(f"_rank{k}") for k, c in enumerate(tie_break)]
    keys = [F.col(c).alias(f"_key{k}") for k, c in enumerate(key)]
    found = right.select(*keys, F.col(right_time).alias("_time"), F.lit(0).alias("_asks"), *rank, no_row.alias("_row"), seen.alias("_seen"))
    asking = left.select(*keys, F.col(left_time).alias("_time"), F.lit(1).alias("_asks"), *no_rank, row.alias("_row"), no_seen.alias("_seen"))
    found = found.where(" AND ".join(f"{c} IS NOT NULL" for c in [*[f"_key{k}" for k in range(len(key))], "_time"]))
    # At equal times the rows to be found come first, the greatest of them last.
    order = Window.partitionBy(*[f"_key{k}" for k in range(len(key))]).orderBy("_time", "_asks", *[f"_rank{k}" for k in range(len(tie_break))])
    latest = F.last("_seen", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    joined = found.union(asking).withColumn("asof", latest).where("_asks = 1")
    return joined.select(*[F.col("_row")[c].alias(c) for c in left.columns], "asof")


def most_open_at_once(intervals: DataFrame, key: Sequence[str], start: str, end: str) -> DataFrame:
    """Per key, ``peak``: the most intervals open at the same time, and ``peak_from``: when that was first reached.

    An interval is open from ``start`` until just before ``end``; one that
    doesn't end after its start never opens.  Starts and ends at the same time
    are added up before anything moves, so a key costs one row per moment at
    which something changes, however many intervals it has.
    """
    changes = intervals.where(F.col(end) > F.col(start)).select(
        *key, F.inline(F.array(F.struct(F.col(start).alias("_at"), F.lit(1).alias("_change")), F.struct(F.col(end).alias("_at"), F.lit(-1).alias("_change"))))
    )
    changes = changes.groupBy(*key, "_at").agg(F.sum("_change").alias("_change"))
    so_far = Window.partitionBy(*key).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    opened = changes.withColumn("_open", F.sum("_change").over(so_far))
    top = opened.groupBy(*key).agg(F.max(F.struct("_open", (-F.col("_at")).alias("_at"))).alias("_top"))
    return top.select(*key, F.col("_top._open").alias("peak"), (-F.col("_top._at")).alias("peak_from"))


def count_before(events: DataFrame, key: Sequence[str], time: str, seconds: int, name: str) -> DataFrame:
    """``events`` with a last column ``name``: the other events of the same key in the ``seconds`` up to each one's time.

    ``time`` is in whole seconds; both ends count, so events of one second
    count for each other.  Time is cut into buckets as long as the look-back,
    and each event is also shown to the next bucket: a task holds two buckets
    of one key, never the whole key.
    """
    bucket = F.floor(F.col(time) / seconds)
    shown = events.select(
        "*", F.inline(F.array(F.struct(bucket.alias("_bucket"), F.lit(True).alias("_own")), F.struct((bucket + 1).alias("_bucket"), F.lit(False).alias("_own"))))
    )
    recent = Window.partitionBy(*key, "_bucket").orderBy(time).rangeBetween(-seconds, 0)
    counted = shown.withColumn(name, F.count("*").over(recent) - 1).where("_own")
    return counted.select(*events.columns, name)
