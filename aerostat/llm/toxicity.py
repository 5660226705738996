"""Toxic texts, found by a classifier that learns from many weak voters.

Voters are words and beginnings of words that toxic texts use far more than
others, and patterns such as several of them in one text.  A generative model
of the votes says how likely each text is toxic: given the class, votes vary
jointly, so their means tell how reliable each voter is and their covariance
which voters only repeat each other.  A linear classifier on more words than
there are voters then learns from these probabilities and scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.llm import words
from aerostat.session import require_checkpoint_dir

#: Lengths in bytes of the beginnings that are looked at, of words that go on after them.
STARTS = (4, 5, 6, 7, 8)
#: Patterns that vote besides the terms.
PATTERNS = 5
#: A term must occur in so many toxic texts to say anything.
LEAST_TEXTS = 3
_NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each word and each of its beginnings: text, hash of the term, hash of the word, start and end of the term."""
    starts, ends, first = words.word_bounds(data, offsets, _NO_LETTER)
    longer = [np.flatnonzero(ends - starts > n) for n in STARTS]
    word = np.concatenate([np.arange(len(starts)), *longer])
    stop = np.concatenate([ends, *[starts[at] + n for at, n in zip(longer, STARTS, strict=True)]])
    kind = np.repeat(np.arange(len(STARTS) + 1, dtype=np.uint64), [len(starts), *map(len, longer)])
    hashes = words.word_hashes(data, starts[word], stop)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return text[word], (hashes ^ kind).view(np.int64), hashes[: len(starts)][word], starts[word], stop


def _texts_with(text: np.ndarray, term: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each text and term in it, one place of it and the number of different words with the term."""
    order = np.lexsort((word, term, text))
    text, term, word = text[order], term[order], word[order]
    new = np.r_[True, (text[1:] != text[:-1]) | (term[1:] != term[:-1])][: len(text)]
    other = new | np.r_[True, word[1:] != word[:-1]][: len(text)]
    begin = np.flatnonzero(new)
    return order[begin], np.add.reduceat(other.astype(np.int64), begin) if len(begin) else begin


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    upto = np.concatenate([[0], np.cumsum(flags)])
    return upto[offsets[1:]] - upto[offsets[:-1]]


def _count_terms(known: np.ndarray | None):
    """Per block of texts: in how many of them each term occurs, and in how many with two words or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in words.text_blocks(batch.column("text")):
                text, term, word, start, stop = terms_of(data, offsets)
                if known is not None:
                    at = np.flatnonzero(np.isin(term, known))
                    text, term, word, start, stop = text[at], term[at], word[at], start[at], stop[at]
                place, different = _texts_with(text, term, word)
                found, example, which = np.unique(term[place], return_index=True, return_inverse=True)
                example = place[example]
                names = [bytes(data[a:b]).decode(errors="ignore") for a, b in zip(start[example], stop[example], strict=True)] if known is None else [None] * len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(names, pa.string()), pa.array(np.bincount(which, minlength=len(found))), pa.array(np.bincount(which, different > 1, len(found)).astype(np.int64))],
                    names=["term", "name", "once", "twice"],
                )

    return run


def _counted(texts: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    parts = texts.select("text").mapInArrow(_count_terms(known), "term long, name string, once long, twice long")
    return parts.groupBy("term").agg(F.max("name").alias("name"), F.sum("once").alias("once"), F.sum("twice").alias("twice"))


@dataclass
class ToxicityModel:
    """Terms that speak for a toxic text, each with how many different words must have it, and their weights."""

    voters: int = 100
    terms: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    least: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    names: list[str] = field(default_factory=list)
    weights: np.ndarray | None = None
    bias: float = 0.0

    def votes(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Blocks of votes, one row for each text: the terms in order, then the patterns.

        The patterns are two voting terms or more, four or more, one in every
        fifty words, letters hidden behind signs, and frequent exclamation.
        """
        distinct = np.unique(self.terms)
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[distinct & 0xFFFF] = True
        for _, data, offsets in words.text_blocks(texts):
            text, term, word, _, _ = terms_of(data, offsets)
            at = np.flatnonzero(maybe[term & 0xFFFF])
            at = at[np.isin(term[at], distinct)]
            place, different = _texts_with(text[at], term[at], word[at])
            place = at[place]
            counts = np.zeros((len(offsets) - 1, len(distinct)), dtype=np.int64)
            counts[text[place], np.searchsorted(distinct, term[place])] = different
            cast = counts[:, np.searchsorted(distinct, self.terms)] >= self.least
            n = cast[:, : self.voters].sum(axis=1)
            letter = ~_NO_LETTER[data]
            sign = np.isin(data, list(b"*$@#"))
            n_words = _per_text(np.r_[letter[:1], letter[1:] & ~letter[:-1]], offsets)
            n_hidden = _per_text(np.r_[False, letter[:-2] & sign[1:-1] & letter[2:], False][: len(data)], offsets)
            n_shouts = _per_text(data == ord("!"), offsets)
            yield np.column_stack([cast, n >= 2, n >= 4, (n > 0) & (50 * n >= n_words), n_hidden > 0, (n_shouts > 0) & (20 * n_shouts >= n_words)])

    def score(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is toxic."""
        raw = [v @ self.weights + self.bias if self.weights is not None else np.full(len(v), self.bias) for v in self.votes(texts)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(raw or [np.zeros(0)]), -30, 30)))


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 50, tolerance: float = 1e-4) -> np.ndarray:
    """How likely each text is toxic given its votes; ``labels`` has 1, 0 or, where nobody said, -1.

    Within each class the votes are taken as jointly normal with one
    covariance.  Expectation-maximisation starts from the labelled texts and
    goes on with all.
    """
    votes, known = votes.astype(np.float64), labels >= 0
    weight, posterior = known.astype(np.float64), np.where(known, labels, 0).astype(np.float64)
    for _ in range(rounds):
        toxic, clean = weight * posterior, weight * (1 - posterior)
        share = np.clip(toxic.sum() / weight.sum(), 1e-6, 1 - 1e-6)
        mean_toxic, mean_clean = toxic @ votes / max(toxic.sum(), 1e-9), clean @ votes / max(clean.sum(), 1e-9)
        spread = (votes.T * weight) @ votes / weight.sum() - share * np.outer(mean_toxic, mean_toxic) - (1 - share) * np.outer(mean_clean, mean_clean)
        line = np.linalg.solve(spread + 0.01 * np.eye(len(spread)), mean_toxic - mean_clean)
        odds = votes @ line - line @ (mean_toxic + mean_clean) / 2 + np.log(share / (1 - share))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        new[known] = labels[known]
        moved, posterior, weight = np.abs(new - posterior)[weight > 0].mean(), new, np.ones(len(votes))
        if moved < tolerance and weight.all():
            break
    return posterior


def _logistic(votes: np.ndarray, target: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on probabilities, by Newton's method."""
    x = np.column_stack([votes, np.ones(len(votes))]).astype(np.float64)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (target - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def _telling(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How much the occurrences of a term tell about the class (log-likelihood ratio); 0 unless far more toxic texts have it."""
    a, b = toxic + 0.5, clean + 0.5
    share = (a + b) / (n_toxic + n_clean + 1)
    rate_a, rate_b = a / (n_toxic + 1), b / (n_clean + 1)

    def gain(k, n, rate):
        return k * np.log(rate / share) + (n + 1 - k) * np.log(np.maximum(1 - rate, 1e-9) / np.maximum(1 - share, 1e-9))

    return np.where((toxic >= LEAST_TEXTS) & (rate_a > 3 * rate_b), gain(a, n_toxic, rate_a) + gain(b, n_clean, rate_b), 0)


def _choose_terms(labelled: DataFrame, most: int, voters: int) -> ToxicityModel:
    """The terms that tell toxic texts from others best, the most telling first."""
    toxic, clean = labelled.where("toxic = 1"), labelled.where("toxic = 0")
    found = _counted(toxic).where(F.col("once") >= LEAST_TEXTS).toArrow().sort_by("term")
    terms, names = found.column("term").to_numpy(), found.column("name").to_pylist()
    counts = _counted(clean, terms).toArrow() if len(terms) else found
    gains = []
    for column in ("once", "twice"):
        others = np.zeros(len(terms))
        others[np.searchsorted(terms, counts.column("term").to_numpy())] = counts.column(column).to_numpy()
        gains.append(_telling(found.column(column).to_numpy(), others, toxic.count(), clean.count()))
    gain = np.concatenate(gains)
    chosen, seen = [], set()
    # Of so many terms, less than one gains as much by chance.
    chance = np.log(max(len(gain), 1))
    for k in np.argsort(-gain, kind="stable"):
        if gain[k] <= chance or len(chosen) == most:
            break
        # Beginnings of one word that occur in the same texts say the same.
        mark = (round(gain[k], 6), names[k % len(terms)][:3], k >= len(terms))
        if mark not in seen:
            seen.add(mark)
            chosen.append(k)
    at = np.array(chosen, dtype=np.int64)
    return ToxicityModel(voters, terms[at % max(len(terms), 1)], 1 + at // max(len(terms), 1), [names[k % len(terms)] for k in chosen])


def train_toxicity_model(documents: DataFrame, max_rows: int = 20_000, voters: int = 100, terms: int = 400) -> ToxicityModel:
    """A model from ``documents`` with a column ``toxic`` (1, 0, or null where nobody said).

    About ``max_rows`` texts are used, the same at every run, equal texts once.
    ``terms`` limits the words and beginnings that the classifier knows,
    ``voters`` how many of them vote on the labels.  Without toxic texts every
    score is the share of toxic texts, or 0.5 without any label.
    """
    require_checkpoint_dir(documents.sparkSession)
    dice = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 30)) / float(1 << 30)
    sample = documents.where(dice < max_rows / max(documents.count(), 1)).select(F.lower("text").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    sample = sample.where("text IS NOT NULL").groupBy(F.sha2("text", 256).alias("same")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).checkpoint()
    model = _choose_terms(sample.where("toxic IS NOT NULL"), terms, voters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [row.tobytes() for block in model.votes(batch.column("text")) for row in np.packbits(block, axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column("same"), batch.column("toxic"), pa.array(votes, pa.binary())], names=["same", "toxic", "votes"])

    rows = sample.mapInArrow(run, "same string, toxic int, votes binary").toArrow().sort_by("same")
    labels = rows.column("toxic").fill_null(-1).to_numpy()
    toxic_share = (labels[labels >= 0].sum() + 0.5) / ((labels >= 0).sum() + 1)
    model.bias = float(np.log(toxic_share / (1 - toxic_share)))
    if not len(model.terms):
        return model
    packed = np.frombuffer(b"".join(rows.column("votes").to_pylist()), np.uint8).reshape(len(rows), -1)
    votes = np.unpackbits(packed, axis=1)[:, : len(model.terms) + PATTERNS]
    voting = np.r_[: min(voters, len(model.terms)), len(model.terms) : votes.shape[1]]
    model.weights, model.bias = _logistic(votes, posterior_labels(votes[:, voting], labels))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows ``doc_id, score`` (0 to 1), one for each row of ``documents``.

    Whole texts are read; null and empty texts are scored like texts without
    any telling word, and equal texts alike.  An empty table gives an empty
    result; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch.column("text")))], names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.lower("text").alias("text")).mapInArrow(run, f"doc_id {kind}, score double")
