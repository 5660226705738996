"""Ranking helpers: top-N per group with ties, and a single winner per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def top_n_with_ties(df: DataFrame, group: Sequence[str], order: Sequence, n: int, rank_col: str | None = "rank") -> DataFrame:
    """Rows whose ``rank()`` within ``group`` is at most ``n``; tied rows share a rank.

    Run it on an aggregated table: the window then sorts one row per group
    member, and Spark inserts a partial group limit before the exchange.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    name = rank_col or "_rank"
    out = df.withColumn(name, F.rank().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def winners(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals the greatest of its ``group`` (ties kept)."""
    return top_n_with_ties(df, group, [F.col(value).desc()], 1, rank_col=None)


def one_per_group(df: DataFrame, group: Sequence[str], order: Sequence) -> DataFrame:
    """The first row of each group under a total ``order`` (a deterministic top-1)."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def pick_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], keep: Sequence[str], extra: Sequence[Column] = ()
) -> DataFrame:
    """One row per group: the ``keep`` columns of the row that sorts first by ``order``.

    Built on ``min_by`` so Spark combines partial winners on the map side; a
    group holding a third of all rows never sorts in a single task.  ``order``
    must be ascending expressions; negate numbers to prefer large values.
    ``extra`` aggregates (aliased) are computed in the same aggregation.
    """
    picked = df.groupBy(*group).agg(
        F.min_by(F.struct(*[F.col(c) for c in keep]), F.struct(*order)).alias("_pick"), *extra
    )
    extra_names = [c for c in picked.columns if c not in (*group, "_pick")]
    return picked.select(*group, *[F.col(f"_pick.{c}").alias(c) for c in keep], *extra_names)


def global_top_n_with_ties(df: DataFrame, value: str, n: int, rank_col: str | None = "rank") -> DataFrame:
    """Rows whose rank by ``value`` (descending, over the whole table) is at most ``n``.

    The cut-off is found with a distributed ``orderBy().limit(n)`` (per-task
    top-n, then a merge), so no single task sorts the table.  Ranks are
    computed on the distinct kept values, of which there are at most ``n``,
    and joined back, so a value shared by a huge number of rows never lands
    in one task.
    """
    cutoff = df.orderBy(F.col(value).desc()).limit(n).agg(F.min(value).alias("_cutoff"))
    kept = df.join(F.broadcast(cutoff), F.col(value) >= F.col("_cutoff")).drop("_cutoff")
    if rank_col is None:
        return kept
    per_value = kept.groupBy(value).agg(F.count("*").alias("_rows"))
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        value, (F.lit(1) + F.coalesce(F.sum("_rows").over(above), F.lit(0))).cast("int").alias(rank_col)
    )
    return kept.join(F.broadcast(ranks), value).select(*df.columns, rank_col)
