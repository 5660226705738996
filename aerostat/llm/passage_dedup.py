"""Removal of passages that an earlier document already has.

A passage is a window of so many neighbouring words, wherever it starts in a
line.  Each window is marked by the smallest hash among the shorter word runs
in it, so equal windows have equal marks, and the neighbouring windows with one
mark form a segment.  One digest per segment is grouped over all documents.
Where all segments of a mark are equal, the earliest stays and the others go.
Only marks whose segments differ need their windows compared one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.llm import words
from aerostat.session import require_checkpoint_dir

_CUT_TYPE = "text string, removed array<struct<start:bigint,length:bigint>>, n_words_removed bigint"
_WORD = re.compile(r"[^ \t\n\x0B\f\r]+")


def _mark(min_words: int, windows: bool = False):
    """Rows ``doc_id, _row, mark, at, n, digest`` of all segments: first word, number of windows and hash of these.

    With ``windows``, only segments whose mark is in the row's ``marks`` are
    given, and ``digest`` lists the hashes of their windows.
    """
    run_words = max(1, min_words // 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, data, offsets in words.text_blocks(batch.column("text")):
                starts, ends, first = words.word_bounds(data, offsets)
                if len(starts) < min_words:
                    continue
                hashes = words.word_hashes(data, starts, ends)
                runs, whole = words.run_hashes(hashes, run_words), words.run_hashes(hashes, min_words)
                at = np.arange(len(whole))
                least = at + np.lib.stride_tricks.sliding_window_view(runs, min_words - run_words + 1).argmin(axis=1)
                text = np.searchsorted(first, at, side="right") - 1
                inside = at + min_words <= first[text + 1]
                at, least, text, whole = at[inside], least[inside], text[inside], whole[inside]
                if not len(at):
                    continue
                new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])])
                n, marks = np.diff(np.r_[new, len(at)]), runs[least[new]].view(np.int64)
                if windows:
                    lists = pa.ListArray.from_arrays(pa.array(np.r_[new, len(at)], pa.int32()), pa.array(whole.view(np.int64)))
                    asked = [set(x) for x in batch.column("marks").slice(begin, len(offsets) - 1).to_pylist()]
                    chosen = np.array([m in asked[t] for m, t in zip(marks.tolist(), text[new].tolist(), strict=True)], dtype=bool)
                    lists, new, n, marks = lists.filter(pa.array(chosen)), new[chosen], n[chosen], marks[chosen]
                else:
                    # The windows' hashes weighed by their place, so that their order counts.
                    place = np.arange(len(at)) - np.repeat(new, n)
                    lists = pa.array(np.add.reduceat(whole * words.mix(place.astype(np.uint64) + np.uint64(1)), new).view(np.int64))
                rows = pa.array(text[new] + begin)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("_row").take(rows), pa.array(marks), pa.array(at[new] - first[text[new]], pa.int64()), pa.array(n, pa.int64()), lists],
                    names=["doc_id", "_row", "mark", "at", "n", "digest"],
                )

    return run


def _cut_text(text: str, repeats: list[dict[str, int]], min_words: int) -> tuple[str, list[dict[str, int]], int]:
    spans = [m.span() for m in _WORD.finditer(text)]
    depth = np.zeros(len(spans) + 1, dtype=np.int64)
    for segment in repeats:
        depth[segment["at"]] += 1
        depth[segment["at"] + segment["n"] + min_words - 1] -= 1
    gone = (np.cumsum(depth) > 0).tolist()
    kept, removed, start, word = [], [], 0, 0
    for line in text.split("\n"):
        end, first = start + len(line), word
        while word < len(spans) and spans[word][0] < end:
            word += 1
        if word > first and all(gone[first:word]):
            removed.append({"start": start, "length": len(line)})
        else:
            rest, done, k = "", start, first
            while k < word:
                if gone[k]:
                    begin = spans[k][0]
                    while k < word and gone[k]:
                        k += 1
                    stop = spans[k][0] if k < word else end
                    removed.append({"start": begin, "length": stop - begin})
                    rest, done = rest + text[done:begin], stop
                else:
                    k += 1
            kept.append(rest + text[done:end])
        start = end + 1
    return "\n".join(kept), removed, sum(gone)


def _cut(texts: pd.Series, repeats: pd.Series, min_words: int) -> pd.DataFrame:
    rows = [(t, [], 0) if t is None or at is None else _cut_text(t, at, min_words) for t, at in zip(texts, repeats, strict=True)]
    return pd.DataFrame(rows, columns=["text", "removed", "n_words_removed"])


def remove_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``documents`` with ``text`` cut and new last columns ``removed`` and ``n_words_removed``.

    A passage is repeated when ``min_words`` or more neighbouring words occur
    before, in lower case and whatever the white space between them.
    Occurrences rank by ``doc_id``, then by position; the first stays, also
    where a later one would overlap it.  ``removed`` lists what was cut from
    each line as structs ``start, length`` in characters of the original text,
    in order.  A line without other words goes with its line break; blank
    lines stay.

    A null or blank text has no passage; rows without ``doc_id`` rank last;
    rows that repeat a ``doc_id`` and text rank alike, so the first of them
    keep their passages together.  Existing columns of the new names are
    replaced.  An empty table stays empty.
    """
    require_checkpoint_dir(documents.sparkSession)
    documents = documents.drop("removed", "n_words_removed")
    row_key = F.xxhash64("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", row_key.alias("_row"), F.lower("text").alias("text"))
    fields = f"doc_id {kind}, _row long, mark long, at long, n long, digest"
    # Read twice below; marking the texts again costs less than keeping a row for every few words.
    segments = texts.mapInArrow(_mark(min_words), f"{fields} long")
    # A null doc_id sorts after all others through the leading flag.
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_row").alias("row"), "at")
    marks = segments.groupBy("mark").agg(F.min(rank).alias("first"), F.count("*").alias("times"), (F.min("digest") != F.max("digest")).alias("differ"))
    later = (F.col("_row") != F.col("first.row")) | (F.col("at") >= F.col("first.at") + min_words)
    # One row per text: its repeated segments, and the marks under which it has to be looked at closer.
    shared = (
        segments.select("_row", "mark", "at", "n")
        .join(marks.where("times > 1").select("mark", "first", "differ"), "mark")
        .groupBy("_row")
        .agg(F.collect_set(F.when(~F.col("differ") & later, F.struct("at", "n"))).alias("equal"), F.collect_set(F.when(F.col("differ"), F.col("mark"))).alias("marks"))
        .checkpoint()
    )
    asked = shared.where(F.size("marks") > 0).select("_row", "marks")
    units = texts.join(asked, "_row").select("doc_id", "_row", "text", "marks").mapInArrow(_mark(min_words, windows=True), f"{fields} array<long>").checkpoint()
    units = units.select("doc_id", "_row", "mark", "at", F.posexplode("digest").alias("k", "window"))
    units = units.select("doc_id", "_row", "mark", "window", (F.col("at") + F.col("k")).alias("at"))
    first = units.groupBy("mark", "window").agg(F.min(rank).alias("first"), F.count("*").alias("times")).where("times > 1")
    single = units.join(first, ["mark", "window"]).where(later).select("_row", "at", F.lit(1).cast("long").alias("n"))
    single = single.groupBy("_row").agg(F.collect_set(F.struct("at", "n")).alias("single"))
    nothing = F.array().cast("array<struct<at:bigint,n:bigint>>")
    repeats = shared.select("_row", "equal").join(single, "_row", "left").select("_row", F.concat("equal", F.coalesce("single", nothing)).alias("_repeats"))
    # The document's own columns stay in one struct, so none can clash with the columns used here.
    joined = documents.select(F.struct("*").alias("document"), row_key.alias("_row")).join(repeats, "_row", "left")

    cut = F.pandas_udf(lambda text, at: _cut(text, at, min_words), _CUT_TYPE)
    joined = joined.withColumn("_cut", cut("document.text", "_repeats"))
    return joined.select(
        *[F.col("_cut.text") if c == "text" else F.col("document")[c].alias(c) for c in documents.columns],
        "_cut.removed",
        "_cut.n_words_removed",
    )
