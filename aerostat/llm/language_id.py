"""Language identification by known words, with shorter and shorter letter groups for unknown ones.

A word seen in training counts with its log frequency in each language.  An
unseen word counts with its longest known beginning and ending, from
``LONGEST`` letters down to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.llm import words

LONGEST = 5
#: Breaks between words: all ASCII characters but letters.
_NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


@dataclass
class LanguageModel:
    """Sorted feature hashes and, for each, the log frequency in every language."""

    languages: list[str]
    features: np.ndarray
    scores: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Rows of the features; -1 for unknown ones."""
        if not len(self.features):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        return np.where(self.features[at] == hashes, at, -1)


class _Words:
    """The words of a block of texts, in lower case."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data = words.LOWER[data]
        self.starts, self.ends, self.first = words.word_bounds(self.data, offsets, _NO_LETTER)
        self.hashes = words.word_hashes(self.data, self.starts, self.ends)
        lead = (self.data & 0xC0) != 0x80
        self.letters = np.append(np.flatnonzero(lead), len(data))
        count = np.concatenate([[0], np.cumsum(lead)])
        self.begin, self.end = count[self.starts], count[self.ends]

    def edges(self, which: np.ndarray, n: int, tail: bool) -> tuple[np.ndarray, np.ndarray]:
        """Those of the given words that have n letters, and the hashes of their first or last n letters."""
        which = which[self.end[which] - self.begin[which] >= n]
        if tail:
            spans = self.letters[self.end[which] - n], self.ends[which]
        else:
            spans = self.starts[which], self.letters[self.begin[which] + n]
        return which, words.mix(words.word_hashes(self.data, *spans) + np.uint64(2 * n + tail))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            for _, data, offsets in words.text_blocks(texts):
                found = _Words(data, offsets)
                every = np.arange(len(found.hashes))
                parts = [(0, found.hashes)]
                for n in range(1, LONGEST + 1):
                    parts += [(2 * n + tail, found.edges(every, n, bool(tail))[1]) for tail in (0, 1)]
                for kind, hashes in parts:
                    values, counts = np.unique(hashes, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(values), kind, np.int32)), pa.array(values.view(np.int64)), pa.array([lang] * len(values), pa.string()), pa.array(counts)],
                        names=["kind", "feature", "lang", "n"],
                    )


def train_language_model(labelled: DataFrame, docs_per_language: int = 2000, max_features: int = 100_000) -> LanguageModel:
    """A model from ``text`` and ``lang`` of ``labelled``; rows without a language are left out.

    It is fitted on a bounded sample: about ``docs_per_language`` documents of
    each language, the same at every run, and the ``max_features`` most
    frequent features of these.
    """
    labelled = labelled.where("lang IS NOT NULL").select("doc_id", "text", "lang")
    docs = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(docs)
    if not languages:
        return LanguageModel([], np.zeros(0, np.uint64), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, docs_per_language / docs[lang])])
    dice = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    table = (
        labelled.where(dice < F.element_at(share, F.col("lang")))
        .select("text", "lang")
        .mapInArrow(_count_features, "kind int, feature long, lang string, n long")
        .groupBy("kind", "feature")
        .agg(F.sum("n").alias("total"), *[F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{k}") for k, lang in enumerate(languages)])
        .orderBy(F.desc("total"), "kind", "feature")
        .limit(max_features)
        .toArrow()
    )
    n = np.column_stack([table.column(f"n{k}").to_numpy() for k in range(len(languages))]).astype(float)
    kinds = table.column("kind").to_numpy()
    scores = np.zeros_like(n)
    for kind in np.unique(kinds):
        rows = kinds == kind
        scores[rows] = np.log((n[rows] + 0.5) / (n[rows].sum(axis=0) + 0.5 * rows.sum()))
    features = table.column("feature").to_numpy().view(np.uint64)
    order = np.argsort(features)
    return LanguageModel(languages, features[order], scores[order])


def _scores(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The summed log frequencies of each text's words, one column for each language."""
    found = _Words(data, offsets)
    known = model.find(found.hashes)
    points = np.where(known[:, None] >= 0, model.scores[known], 0.0)
    for tail in (False, True):
        left = np.flatnonzero(known < 0)
        for n in range(LONGEST, 0, -1):
            which, hashes = found.edges(left, n, tail)
            rows = model.find(hashes)
            points[which[rows >= 0]] += model.scores[rows[rows >= 0]] / 2
            left = np.setdiff1d(left, which[rows >= 0], assume_unique=True)
    sums = np.concatenate([np.zeros((1, points.shape[1])), np.cumsum(points, axis=0)])
    return sums[found.first[1:]] - sums[found.first[:-1]]


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows ``doc_id, lang_pred, score``, one for each row of ``documents``.

    ``score`` is the probability of the predicted language among those of the
    model, all equally likely beforehand.  Texts that are null or have no
    letter, and all texts if the model knows no language, get ``und`` with
    score 0.  Ties go to the first language in alphabetical order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in words.text_blocks(batch.column("text")):
                n = len(offsets) - 1
                langs, best = ["und"] * n, np.zeros(n)
                if model.languages:
                    sums = _scores(model, data, offsets)
                    odds = np.exp(sums - sums.max(axis=1, keepdims=True))
                    top = odds.argmax(axis=1)
                    ascii_letters = np.concatenate([[0], np.cumsum(~_NO_LETTER[data] & (data < 128))])
                    for k in range(n):
                        own = data[offsets[k] : offsets[k + 1]]
                        if ascii_letters[offsets[k + 1]] > ascii_letters[offsets[k]] or any(map(str.isalpha, own.tobytes().decode())):
                            langs[k], best[k] = model.languages[top[k]], 1 / odds[k].sum()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, n), pa.array(langs, pa.string()), pa.array(best)],
                    names=["doc_id", "lang_pred", "score"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
