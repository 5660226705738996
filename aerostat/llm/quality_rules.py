"""Filtering by rules that vote, weighed by how reliable each turns out to be.

Every rule calls a text good or bad, or abstains.  Nobody labels anything:
expectation-maximisation finds, from how the votes agree over the whole
corpus, how often good and bad texts get each vote.  The probability of a
good text given all votes then decides, instead of every rule having a veto.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostat.llm.text_stats import with_text_statistics
from aerostat.session import require_checkpoint_dir

#: A vote against a text is at least so many times as frequent among bad texts as among good ones.
LEAST_RATIO = 3


def _rules() -> list[Column]:
    """Each rule's vote: -1 bad, 1 good, 0 abstains.  Signs of noise speak against a text, their absence for nothing."""

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    noise = [
        share("n_symbols", "word_chars") >= 0.05,
        share("n_symbols", "n_words") >= 0.25,
        share("n_capitals", "word_chars") >= 0.3,
        share("n_shouts", "n_words") >= 0.2,
        share("n_repeat_words", "n_words") >= 0.2,
        share("n_distinct_words", "n_words") <= 0.2,
        share("n_dup_lines", "n_lines") >= 0.3,
    ]
    words_per_stop = share("n_words", "n_stops")
    sentences = F.when(words_per_stop.between(2, 40), 1).when(words_per_stop > 100, -1).otherwise(0)
    return [F.when(x, -1).otherwise(0) for x in noise] + [sentences]


def _log_odds(rates: np.ndarray) -> Column:
    """The log odds of a good text: each vote, and each abstention, counts by how much oftener good texts get it."""
    total = F.lit(0.0)
    for k, weights in enumerate(np.log(rates[0] / rates[1]).tolist()):
        total = total + F.get(F.array(*map(F.lit, weights)), F.get("votes", F.lit(k)) + 1)
    return total


def learn_rates(votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-6) -> np.ndarray:
    """How often good and bad texts get each vote of each rule: an array of (good or bad, rule, vote + 1).

    ``votes`` holds the patterns of votes that occur, one per row, and
    ``counts`` their texts.  A rule that nearly all texts pass thus says
    little, however often it votes, and can't outvote one that few texts
    break.  Good and bad texts are equally likely before any vote; were that
    share learned too, calling everything good would explain the votes best.
    Bad texts get each vote against them at least ``LEAST_RATIO`` times as
    often as good ones, so a rule that agrees with no other keeps its say, and
    no vote for a text is taken as a sign of a bad one.  The steps end when no
    rate moves by ``tolerance``.
    """
    cast = votes[:, :, None] == np.array([-1, 0, 1])
    # Five texts' worth of a first opinion keep rules that hardly ever vote from being certain.
    first = np.broadcast_to(np.array([[[0.04, 0.95, 0.01]], [[0.3, 0.69, 0.01]]]), (2, votes.shape[1], 3))
    rates, moved = first, 1.0
    while moved > tolerance:
        odds = (cast * np.log(rates[0] / rates[1])).sum(axis=(1, 2))
        good = 1 / (1 + np.exp(-odds))
        weights = np.stack([counts * good, counts * (1 - good)])
        new = np.einsum("cp,pkv->ckv", weights, cast) + 5 * first
        new /= new.sum(axis=2, keepdims=True)
        good_votes, bad_votes = new[:, :, 2], new[:, :, 0]
        good_votes[:, good_votes[0] < good_votes[1]] = good_votes.mean(axis=0)[good_votes[0] < good_votes[1]]
        weak = bad_votes[1] < LEAST_RATIO * bad_votes[0]
        often = np.minimum(2 * bad_votes.mean(axis=0) * LEAST_RATIO / (1 + LEAST_RATIO), 0.9)
        bad_votes[:, weak] = np.stack([often / LEAST_RATIO, often])[:, weak]
        new[:, :, 1] = np.maximum(1 - new[:, :, 0] - new[:, :, 2], 1e-6)
        moved, rates = np.abs(new - rates).max(), new
    return rates


def filter_by_rules(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """One row for each row of ``documents``: ``doc_id``, base counts, ``base_failed``, ``kept`` and ``quality``.

    ``base_failed`` marks texts of under 10 words or with over a fifth of them
    in repeated windows; they are never kept.  Of the others, those stay whose
    ``quality``, the probability of a good text given the rules' votes, is
    ``least`` or more.  Null and empty texts fail the base rules; repeated
    rows get equal results; an empty table gives an empty one.
    """
    require_checkpoint_dir(documents.sparkSession)
    voted = with_text_statistics(documents).withColumn("votes", F.array(*_rules()))
    voted = voted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "votes").checkpoint()
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # Texts with equal votes count together: at most three to the power of the number of rules rows, however many texts.
    patterns = voted.groupBy("votes").count().collect()
    votes = np.array([r["votes"] for r in patterns]).reshape(len(patterns), len(_rules()))
    quality = 1 / (1 + F.exp(-_log_odds(learn_rates(votes, np.array([r["count"] for r in patterns])))))
    return voted.withColumns({"base_failed": failed, "quality": quality}).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("quality") >= least)).alias("kept"), "quality",
    )
