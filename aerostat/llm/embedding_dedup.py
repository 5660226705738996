"""Near-duplicate vectors by cosine, compared within the cells of a spherical k-means.

Every vector goes to its few nearest cells, so close neighbours on either side
of a border still meet.  Some pairs share no cell even so; all vectors are
dealt to the cells of new centres until that adds no link.  Cells are cut into
blocks, and each pair of blocks is one matrix product in one task: memory is
bounded however large a cell gets.  Only counts and a spanning forest of the
links leave a task.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.llm.components import connected_components, smallest_linked
from aerostat.session import require_checkpoint_dir

#: Nearest cells that each vector is compared in.
CELLS_EACH = 3
BLOCK_ROWS = 1024


def _unit(column: pa.Array) -> np.ndarray:
    rows = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """Unit centres; each moves to the direction of the sum of the rows nearest to it by cosine."""
    centres = rows[np.random.default_rng(seed).permutation(len(rows))[:cells]]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1e-300), centres)
    return centres


def _compare(least: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("node")
        ids, block = table.column("node").to_numpy(), table.column("block").to_numpy()
        rows, copies = _unit(table.column("embedding").combine_chunks()), table.column("copies").to_numpy()
        cells = np.stack(table.column("cells").combine_chunks().to_numpy(zero_copy_only=False))
        links = rows @ rows.T >= least
        np.fill_diagonal(links, False)
        # A pair that meets in several places counts in one: the first cell it shares, in the task of its two blocks.
        first, second, cell = table.column("first")[0].as_py(), table.column("second")[0].as_py(), table.column("cell")[0].as_py()
        if first != second:
            links &= block[:, None] != block[None, :]
        at, k = np.nonzero(cells < cell)
        order = np.argsort(cells[at, k], kind="stable")
        for met in np.split(at[order], np.flatnonzero(np.diff(cells[at, k][order])) + 1):
            links[np.ix_(met, met)] = False
        return pa.table({"node": ids, "n": links @ copies, "root": ids[smallest_linked(links)]})

    return run


def _links_in_cells(nodes: DataFrame, centres: list[np.ndarray], least: float) -> DataFrame:
    """Rows ``node, n, root``: links within the cells of the last centres, without pairs that share a cell of earlier ones."""
    each = min(CELLS_EACH, len(centres[-1]))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _unit(batch.column("embedding"))
            nearest = [np.argpartition(-(rows @ c.T), each - 1, axis=1)[:, :each] + k * len(c) for k, c in enumerate(centres)]
            cells = np.concatenate(nearest, axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int64()))], names=[*batch.schema.names, "cells"])

    placed = nodes.select("node", "copies", "embedding").mapInArrow(assign, "node long, copies long, embedding array<double>, cells array<long>")
    placed = placed.withColumn("cell", F.explode(F.slice("cells", -each, each)))
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    # Each block meets itself and every other block of its cell once.
    placed = placed.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select("*", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")).drop("other", "blocks")
    return placed.groupBy("cell", "first", "second").applyInArrow(_compare(least), "node long, n long, root long").checkpoint()


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, cell_rows: int = 1000, sample_rows: int = 20_000) -> DataFrame:
    """Rows ``vec_id, n_links, component_id, kept``, one for each row of ``vectors`` (``vec_id, embedding``).

    Vectors are linked when their cosine, in double precision, is ``least`` or
    more.  ``n_links`` counts the other rows linked directly; a component is
    named by its smallest ``vec_id``, and that row is kept.  The cells are
    fitted on about ``sample_rows`` rows; all rows are compared.

    Null and zero vectors, vectors with null, infinite or NaN components, and
    vectors of another length than most have no links.  A row without
    ``vec_id`` is left uncompared: no links, component null, kept.  An empty
    table gives an empty result.
    """
    require_checkpoint_dir(vectors.sparkSession)
    value = F.col("embedding")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(value, lambda x: x != 0)
    usable = vectors.where(F.col("vec_id").isNotNull() & sound).select("vec_id", value.cast("array<double>").alias("embedding"))
    lengths = usable.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").first()
    nothing = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if lengths is None:
        return nothing
    usable = usable.where(F.size("embedding") == lengths["length"]).withColumn("same", F.unhex(F.sha2(F.to_json(F.struct("embedding")), 256)))

    # Equal vectors are compared as one.
    nodes = usable.groupBy("same").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")).checkpoint()
    n = nodes.count()
    dice = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / float(1 << 30)
    sample = nodes.where(dice < sample_rows / n).select("embedding").toArrow().column("embedding").combine_chunks()
    sample = sample if len(sample) else pa.array([r["embedding"] for r in nodes.select("embedding").take(1)])
    sample, n_cells = _unit(sample), max(1, min(n // cell_rows, len(sample) // 20))
    centres, found = [], None
    for k in itertools.count():
        centres.append(spherical_kmeans(sample, n_cells, seed=5 + k))
        more = _links_in_cells(nodes, centres, least)
        found = more if found is None else found.union(more)
        # With so few cells every pair has met.
        if n_cells <= CELLS_EACH or not more.where("n > 0").take(1):
            break

    linked = found.groupBy("node").agg(F.sum("n").alias("n"))
    group = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    result = (
        usable.select("vec_id", "same")
        .join(nodes.select("same", "node", "copies"), "same")
        .join(linked, "node", "left")
        .join(group, "node", "left")
        .select(
            F.col("vec_id").alias("_id"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("_links"), F.coalesce("component", "node").alias("_component")
        )
        .distinct()
    )
    return vectors.join(result, vectors.vec_id == F.col("_id"), "left").select(
        "vec_id",
        F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("_component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("_component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
