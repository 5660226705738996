"""Which tokens of one vocabulary stand for which tokens of another.

Both tokenizers encode the same bytes.  Wherever a token of each ends at the
same byte, the text can be cut, so the cuts divide both id lists into groups
that cover equal bytes, and the tokens of a group are linked.  How many
documents link a pair of ids tells how well the two match.

Documents are worked on in blocks.  A block lists each pair that it links
once, so the counts of the whole corpus travel once per block and not once per
document.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerostat.session import require_checkpoint_dir

#: How the byte-level vocabulary's training split texts into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer runs of white space exceed the stack of the quicker encoder, so texts with one go through the other.
LONGEST_SPACE = 50_000
#: Characters of text in a block; a longer text is a block of its own.
BLOCK_CHARACTERS = 2_000_000
#: A pair is one number: the id of the first vocabulary, and the second's in so many low bits.
PAIR_BITS = 20
#: Groups with more links than this are linked id by id, not occurrence by occurrence.
MANY_LINKS = 4096


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Two tokenizers and the bytes of their tokens.

    ``byte_level`` is the text of a ``tokenizer.json`` file with a byte-level
    BPE model, ``pieces`` the content of a SentencePiece model with byte
    fallback.  Special tokens are plain text to both.
    """

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        of = _byte_of_character()
        vocabulary = json.loads(byte_level)
        special = {x["content"] for x in vocabulary["added_tokens"]}
        ranks = {bytes(map(of.__getitem__, t)): i for t, i in vocabulary["model"]["vocab"].items() if t not in special}
        self.quick = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.patient = Tokenizer.from_str(byte_level)
        self.patient.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            first_bytes[i] = token
        ids = range(self.second.get_piece_size())
        second_bytes = [
            bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i in ids for p in [self.second.id_to_piece(i)]
        ]
        self.token_bytes = [pa.array(x, pa.large_binary()) for x in (first_bytes, second_bytes)]
        self.lengths = [np.array(list(map(len, x))) for x in (first_bytes, second_bytes)]
        self.size = max(len(first_bytes), len(second_bytes))
        # Each id as text, followed by what comes after it within and at the end of its side of a group.
        self.written = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(self.size)], pa.large_binary())

    def encode_bytes(self, text: str) -> list[int]:
        """The ids of the byte-level vocabulary."""
        if len(text) > LONGEST_SPACE and any(len(x) > LONGEST_SPACE for x in re.findall(r"\s+", text)):
            return self.patient.encode(text, add_special_tokens=False).ids
        return self.quick.encode_ordinary(text)

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of both, or none when either doesn't keep all bytes of a space and the text."""
        if not text:
            return [], []
        whole = pa.py_buffer(f" {text}".encode())
        ids = self.encode_bytes(f" {text}"), self.second.encode(text)
        for side, tokens in zip(ids, self.token_bytes, strict=True):
            if not _joined(tokens, np.array(side, dtype=np.int64)).equals(whole):
                return [], []
        return ids

    def cuts(self, first: Sequence[int], second: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens of each side lie before every common end, in order."""
        ends = [np.cumsum(n[np.asarray(ids, dtype=np.int64)]) for ids, n in zip((first, second), self.lengths, strict=True)]
        is_end = np.zeros((2, max(ends[0][-1], ends[1][-1]) + 1), dtype=bool)
        is_end[0, ends[0]] = is_end[1, ends[1]] = True
        return np.flatnonzero(is_end[1, ends[0]]) + 1, np.flatnonzero(is_end[0, ends[1]]) + 1

    def groups_text(self, first: np.ndarray, second: np.ndarray, cuts: tuple[np.ndarray, np.ndarray]) -> pa.Buffer:
        """The groups as ``a1,a2|b1;a3|b2``."""
        sizes = [np.diff(c, prepend=0) for c in cuts]
        codes = np.empty(len(first) + len(second), dtype=np.int64)
        # In writing, a group's first side comes after all earlier groups, its second side after its own first one.
        for ids, size, other, mark in ((first, sizes[0], cuts[1] - sizes[1], 1), (second, sizes[1], cuts[0], 2)):
            at = np.arange(len(ids)) + np.repeat(other, size)
            last = np.zeros(len(ids), dtype=np.int64)
            last[np.cumsum(size) - 1] = mark * self.size
            codes[at] = ids + last
        text = _joined(self.written, codes)
        return text.slice(0, text.size - 1)


def linked_pairs(first: np.ndarray, second: np.ndarray, cuts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of ids that a document links, in ascending order, and how often it links each."""
    m, n = (np.diff(c, prepend=0) for c in cuts)
    a, b = cuts[0] - m, cuts[1] - n
    large = np.flatnonzero(m * n > MANY_LINKS)
    small = np.flatnonzero(m * n <= MANY_LINKS)
    links = (m * n)[small]
    group = np.repeat(small, links)
    k = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    found = [first[a[group] + k // n[group]] << PAIR_BITS | second[b[group] + k % n[group]]]
    times = [np.ones(len(group), dtype=np.int64)]
    for g in large:
        (x, nx), (y, ny) = (np.unique(ids[s : s + k], return_counts=True) for ids, s, k in ((first, a[g], m[g]), (second, b[g], n[g])))
        found.append((x[:, None] << PAIR_BITS | y).ravel())
        times.append(np.outer(nx, ny).ravel())
    pairs, which = np.unique(np.concatenate(found), return_inverse=True)
    return pairs, np.bincount(which, np.concatenate(times), len(pairs)).astype(np.int64)


def _joined(table: pa.Array, ids: np.ndarray) -> pa.Buffer:
    """The bytes of the entries ``ids`` of ``table``, one after the other."""
    taken = table.take(pa.array(ids))
    ends = np.frombuffer(taken.buffers()[1], dtype=np.int64)
    return taken.buffers()[2].slice(0, int(ends[len(ids)]))


@functools.lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _align_block(aligner: Aligner, ids: pa.Array, texts: list[str | None]) -> dict[str, pa.Array]:
    """A block's distinct pairs, the number of its documents that link each, and its documents as a compressed Arrow batch."""
    counts, digests, pairs, times = [], [], [], []
    for text in texts:
        first, second = aligner.encode(text)
        if not first:
            counts.append((0, 0, 0, 0))
            digests.append("")
            pairs.append(np.zeros(0, np.int64))
            times.append(np.zeros(0, np.int64))
            continue
        first, second = np.array(first, dtype=np.int64), np.array(second, dtype=np.int64)
        cuts = aligner.cuts(first, second)
        found, often = linked_pairs(first, second, cuts)
        pairs.append(found)
        times.append(often)
        counts.append((len(first), len(second), len(cuts[0]), int(often.sum())))
        digests.append(hashlib.sha256(aligner.groups_text(first, second, cuts)).hexdigest())
    distinct, which, documents = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
    bounds = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int64())
    lists = [pa.LargeListArray.from_arrays(bounds, pa.array(x, pa.int64())) for x in (which, np.concatenate(times))]
    numbers = [pa.array(x, pa.int64()) for x in zip(*counts, strict=True)]
    batch = pa.RecordBatch.from_arrays([ids, *numbers, pa.array(digests), *lists], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return {
        "pairs": pa.array([distinct], pa.list_(pa.int64())),
        "docs": pa.array([documents], pa.list_(pa.int64())),
        "documents": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
    }


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    start, block, size = 0, [], 0
    for k, text in enumerate(texts):
        block.append(text.as_py())
        size += len(block[-1] or "")
        if size >= BLOCK_CHARACTERS:
            yield start, block
            start, block, size = k + 1, [], 0
    if block:
        yield start, block


def _count_links(block: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block, with the corpus-wide counts of the pairs that they link."""
    rows = pa.ipc.open_stream(block.column("documents")[0].as_buffer()).read_all().combine_chunks()
    counts = counts.sort_by("pair")
    lists = rows.column("pairs").combine_chunks()
    which, times = lists.flatten().to_numpy(), rows.column("times").combine_chunks().flatten().to_numpy()
    bounds = lists.offsets.to_numpy()
    sums = []
    for name in ("best", "n"):
        upto = np.concatenate([[0], np.cumsum(times * counts.column(name).to_numpy()[which])])
        sums.append(pa.array(upto[bounds[1:]] - upto[bounds[:-1]], pa.int64()))
    rows = rows.append_column("n_best", sums[0]).append_column("count_sum", sums[1])
    return rows.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokens(documents: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Rows ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``, one for each row of ``documents``.

    ``n_a`` and ``n_b`` count the tokens of the two vocabularies, ``n_groups``
    the stretches between common ends and ``n_links`` the pairs of tokens that
    share one.  The count of a pair of ids is the number of documents that
    link it.  ``n_best`` counts the links whose pair no other pair with the
    same first id beats, ``count_sum`` adds up the counts of all links, and
    ``groups_sha256`` is the checksum of the groups' ids.

    Null and empty texts, and texts whose bytes one of the tokenizers changes,
    have no tokens: zeros and an empty checksum.  Repeated rows count as
    documents of their own; an empty table gives an empty result.
    """
    require_checkpoint_dir(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _aligner(byte_level, pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, texts in _blocks(batch.column("text")):
                found = _align_block(aligner, batch.column("doc_id").slice(start, len(texts)), texts)
                yield pa.RecordBatch.from_pydict({"block": pa.array([number], pa.int64()), **found})
                number += 1

    kind = documents.schema["doc_id"].dataType.simpleString()
    blocks = documents.select("doc_id", "text").mapInArrow(run, "block long, pairs array<long>, docs array<long>, documents binary").checkpoint()
    linked = blocks.select("block", F.inline(F.arrays_zip("pairs", "docs"))).withColumnRenamed("pairs", "pair")
    counted = linked.groupBy("pair").agg(F.sum("docs").alias("n")).withColumn("a", F.shiftright("pair", PAIR_BITS))
    highest = counted.groupBy("a").agg(F.max("n").alias("highest"))
    counted = counted.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    counts = linked.select(F.col("block").alias("of"), "pair").join(counted, "pair")
    return (
        blocks.select("block", "documents")
        .groupBy("block")
        .cogroup(counts.groupBy("of"))
        .applyInArrow(
            _count_links, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
        )
    )
