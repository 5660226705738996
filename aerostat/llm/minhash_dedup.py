"""Near-duplicate documents by one-permutation MinHash.

Each text becomes its set of word shingles.  One hash function deals the
shingles into bins; the smallest hash of each bin forms the signature, and an
empty bin borrows from a bin that a second hash picks (optimal densification).
Groups of bins form band keys.  Documents that share a band key are candidates,
but a bucket first offers edges to a few of its members only, so the number of
candidates grows with the size of a bucket and not with its square.  Every
link is confirmed on the full shingle sets.  Where a bucket still holds
documents of several components after that, such as pages of one template just
below the threshold, all its documents are compared with each other.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.llm import words
from aerostat.llm.components import connected_components, smallest_linked
from aerostat.session import require_checkpoint_dir

BANDS, ROWS = 32, 5
PICKED_CENTRES = 3
#: Documents on each side of a comparison of all with all.
BLOCK_DOCS = 512
#: Shingles that more documents of a comparison have are counted by matrix product, so many at a time.
RARE_IN, COLUMNS = 32, 4096
#: Up to so many documents are sent to the texts instead of moving all texts.
FEW_DOCS = 100_000
_BINS = BANDS * ROWS
_BIN_STARTS = np.array([(k << 64) // _BINS for k in range(_BINS)], dtype=np.uint64)
_TRIES = 32
_FOLD = np.uint64(0xD6E8FEB86659FD93)


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words none."""
    starts, ends, first = words.word_bounds(data, offsets)
    hashes = words.word_hashes(words.LOWER[data], starts, ends)
    rolled = hashes.copy()
    for k in range(1, size):
        rolled[:-k] = words.mix(rolled[:-k] * _FOLD + hashes[k:])
    for begin, end in zip(first[:-1], first[1:], strict=True):
        if 0 < end - begin < size:
            whole = np.uint64(end - begin)
            for h in hashes[begin:end]:
                whole = words.mix(np.array([whole]) * _FOLD + h)[0]
            yield np.array([whole])
        else:
            yield np.unique(rolled[begin : max(begin, end - size + 1)])


@functools.cache
def _donors(first_try: int) -> np.ndarray:
    """For each bin, the bins that it borrows from in its next tries when it is empty."""
    tries = np.arange(first_try, first_try + _TRIES, dtype=np.uint64) * np.uint64(_BINS)
    return (words.mix(np.arange(_BINS, dtype=np.uint64)[:, None] + tries) % np.uint64(_BINS)).astype(np.int64)


def _band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of band keys for each non-empty set of sorted hashes."""
    at = np.stack([np.searchsorted(s, _BIN_STARTS) for s in sets])
    sizes = np.array([[len(s)] for s in sets])
    filled = at < np.concatenate([at[:, 1:], sizes], axis=1)
    own = np.stack([s[np.minimum(a, len(s) - 1)] for s, a in zip(sets, at, strict=True)])
    bins, first_try = own.copy(), 0
    rows, cols = np.nonzero(~filled)
    while len(rows):
        tries = _donors(first_try)[cols]
        usable = filled[rows[:, None], tries]
        found = usable.any(axis=1)
        chosen = tries[found, usable[found].argmax(axis=1)]
        bins[rows[found], cols[found]] = own[rows[found], chosen]
        rows, cols, first_try = rows[~found], cols[~found], first_try + _TRIES
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS))
    for k in range(ROWS):
        keys = words.mix(keys * _FOLD + bins[:, k::ROWS])
    return keys


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in words.text_blocks(batch.column("text")):
                sets = list(_shingles(data, offsets, size))
                some = [s for s in sets if len(s)]
                keys = iter(_band_keys(some).view(np.int64).tolist() if some else [])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "bands"],
                )

    return run


def _confirm(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                [s for _, data, offsets in words.text_blocks(batch.column(c)) for s in _shingles(data, offsets, size)]
                for c in ("text_a", "text_b")
            ]
            keep = []
            for x, y in zip(*sets, strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both) and both > 0)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common shingles of all pairs of sets; the diagonal has no meaning."""
    n = len(sets)
    _, column, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    both = np.zeros((n, n), dtype=np.float32)
    # Few documents have a rare shingle, so its pairs are listed: each entry with the k-th after it.
    rare = (spread[column] > 1) & (spread[column] <= RARE_IN)
    order = np.argsort(column[rare], kind="stable")
    rows, columns = row[rare][order], column[rare][order]
    for k in range(1, RARE_IN):
        same = columns[k:] == columns[:-k]
        np.add.at(both, (rows[:-k][same], rows[k:][same]), 1)
    both += both.T
    number = np.cumsum(spread > RARE_IN) - 1
    often = spread[column] > RARE_IN
    rows, columns = row[often], number[column[often]]
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, COLUMNS):
        here = (columns >= start) & (columns < start + COLUMNS)
        has = np.zeros((n, min(COLUMNS, int(number[-1]) + 1 - start)), dtype=np.float32)
        has[rows[here], columns[here] - start] = 1
        both += has @ has.T
    return both


def _compare_all(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").combine_chunks()
        sets = [s for _, data, offsets in words.text_blocks(table.column("text").combine_chunks()) for s in _shingles(data, offsets, size)]
        both, sizes = _common(sets).astype(np.float64), np.array([len(s) for s in sets])
        linked = (100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)) & (both > 0)
        np.fill_diagonal(linked, False)
        roots = smallest_linked(linked)
        tied = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"a": nodes.take(pa.array(tied)), "b": nodes.take(pa.array(roots[tied]))})

    return run


def _uncompared(crowded: DataFrame, group: DataFrame) -> DataFrame:
    """Rows ``node, component``: documents of buckets that hold several groups; buckets with common documents are one component."""
    placed = crowded.join(group, "node", "left").select("node", "bucket", F.coalesce("component", "node").alias("group"))
    mixed = placed.groupBy("bucket").agg(F.min("node").alias("b"), F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    return connected_components(placed.join(mixed, "bucket").select(F.col("node").alias("a"), "b"))


def _candidates(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows ``a, b, shared``: star-shaped edges within buckets and the number of buckets that offer them.

    The second table has the rows ``node, bucket`` of all buckets in which these edges leave out some pair.

    Each bucket has a few centres: the member with the most company over all
    buckets, which finds the original that many copies stem from, and some
    picked by a hash of bucket and member, which differ from bucket to bucket
    and so tie copies to many others of their group.
    """
    # Equal sets go as one node, so exact copies never meet in a bucket.
    nodes = signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands")
    )
    entries = nodes.select("node", F.explode("bands").alias("bucket")).distinct()
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    entries = entries.join(shared, "bucket").checkpoint()
    company = entries.groupBy("node").agg(F.sum("n").alias("company"))
    weighed = entries.join(company, "node")
    picked = [F.min_by("node", F.xxhash64("bucket", "node", F.lit(k))) for k in range(PICKED_CENTRES)]
    hub = F.max_by("node", F.struct("company", -F.col("node")))
    centres = weighed.groupBy("bucket").agg(F.array_distinct(F.array(hub, *picked)).alias("centres")).checkpoint()
    entries = entries.join(centres, "bucket")
    edges = (
        entries
        .select("node", F.explode("centres").alias("centre"))
        .where("node <> centre")
        .groupBy(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b"))
        .agg(F.count("*").alias("shared"))
        .checkpoint()
    )
    return edges, entries.where(F.col("n") - F.size("centres") > 1).select("node", "bucket")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Rows ``doc_id, n_shingles, component_id, kept``, one for each row of ``documents``.

    Two documents are linked when 100 * |A and B| >= percent * |A or B| for
    their shingle sets; a component holds all that links reach, is named by
    its smallest ``doc_id`` and keeps that document.  Words are runs outside
    space and \\t..\\r with A-Z in lower case.  A text shorter than a shingle
    is one shingle.

    Texts without words, null texts among them, are linked with nothing and
    kept.  A row without ``doc_id`` has no name to link by: its component is
    null and it is kept.  Rows that share a ``doc_id`` count as one document.
    An empty table gives an empty result.
    """
    require_checkpoint_dir(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    signed = texts.mapInArrow(_sign(shingle_words), f"{_id_type(documents)}, n_shingles long, set_key binary, bands array<long>").checkpoint()
    candidates, crowded = _candidates(signed)

    def confirmed(pairs: DataFrame) -> DataFrame:
        sides = pairs.select("a", "b")
        for side in ("a", "b"):
            sides = sides.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
        return sides.mapInArrow(_confirm(shingle_words, percent), pairs.select("a", "b").schema).checkpoint()

    # First each document's most promising edge; then only edges between what is still apart.
    best = candidates.groupBy("a").agg(F.max_by("b", F.struct("shared", -F.col("b"))).alias("b"))
    links = confirmed(best)
    group = connected_components(links).checkpoint()
    apart = candidates.join(best, ["a", "b"], "left_anti")
    for side in ("a", "b"):
        apart = apart.join(group.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}")), side, "left")
    apart = apart.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
    links = links.union(confirmed(apart))

    # What no centre was compared with: all pairs, block by block.
    rest = _uncompared(crowded, connected_components(links)).checkpoint()
    n = rest.count()
    if n:
        blocks = rest.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("blocks"))
        rest = rest.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        rest = texts.join(F.broadcast(rest) if n <= FEW_DOCS else rest, texts.doc_id == F.col("node"))
        rest = rest.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        rest = rest.select("node", "text", "component", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
        links = links.union(rest.groupBy("component", "first", "second").applyInArrow(_compare_all(shingle_words, percent), links.schema).checkpoint())

    # Exact copies hang on the smallest of them.
    named = signed.where("doc_id IS NOT NULL").select("doc_id", "n_shingles", "set_key")
    copies = named.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last"))
    twins = named.join(copies.where("node <> last"), "set_key").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    group = connected_components(links.union(twins))
    return signed.join(group, signed.doc_id == group.node, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _id_type(documents: DataFrame) -> str:
    return f"doc_id {documents.schema['doc_id'].dataType.simpleString()}"
