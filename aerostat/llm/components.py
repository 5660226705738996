"""Connected components of a graph that is held as an edge table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.session import require_checkpoint_dir

#: Edge tables of up to so many rows are joined up on the driver, where a round needs no job.
SMALL_EDGES = 100_000


def smallest_linked(linked: np.ndarray) -> np.ndarray:
    """For a symmetric link matrix, the smallest row that links lead to from each row."""
    labels = np.arange(len(linked))
    while True:
        new = np.where(linked, labels[None, :], len(linked)).min(axis=1)
        new = np.minimum(labels, new)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _join_up(links: pa.Table) -> pa.Table:
    above: dict = {}

    def root(x):
        while (up := above.setdefault(x, x)) != x:
            above[x] = x = above[up]
        return x

    for pair in zip(*(links.column(c).to_pylist() for c in ("hi", "lo")), strict=True):
        a, b = map(root, pair)
        above[max(a, b)] = min(a, b)
    kind = links.schema.field("hi").type
    return pa.table({"node": pa.array(list(above), kind), "component": pa.array([root(x) for x in list(above)], kind)})


def connected_components(edges: DataFrame, small: int = SMALL_EDGES) -> DataFrame:
    """Rows ``node, component`` of every node that has an edge; the component is its smallest node.

    ``edges`` has the columns ``a`` and ``b``; direction, repeats, nulls and
    loops don't matter.  Every round hangs each node's larger neighbours on
    the smallest node around it, then each node's smaller neighbours on the
    smallest of them (the large-star and small-star steps), until the edges
    no longer change.  The number of rounds grows with the logarithm of the
    graph's size, neighbourhoods are only ever reduced to their minimum, and
    each round ends in the session's checkpoint folder.  Up to ``small``
    distinct edges are joined up on the driver instead.
    """
    require_checkpoint_dir(edges.sparkSession)
    links = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
        .checkpoint()
    )
    if links.count() <= small:
        return edges.sparkSession.createDataFrame(_join_up(links.toArrow()))
    state = None
    while True:
        around = links.union(links.select("lo", "hi"))
        least = around.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        large = around.where(F.col("lo") > F.col("hi")).join(least, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = small.where("hi <> lo").union(least).distinct().checkpoint()
        # The edge set has settled when its size and an order-free hash of it stay the same.
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        links.select("lo", "lo").distinct()
    )
