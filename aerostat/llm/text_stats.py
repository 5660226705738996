"""Counts over whole texts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
_SPACES = " \t\n\x0b\x0c\r"


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _covered(repeated: Column) -> Column:
    """Words in windows that start at the given positions, in ascending order."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))
    return F.aggregate(
        repeated,
        start,
        lambda acc, at: F.struct((at + WINDOW).alias("upto"), (acc.n + at + WINDOW - F.greatest(acc.upto, at)).alias("n")),
        lambda acc: acc.n.cast("long"),
    )


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of each text, a null text counting as empty.

    Words are runs of characters outside space and \\t..\\r.

    * ``n_words``, ``n_distinct_words``, ``word_chars`` (characters in words)
    * ``n_symbols``: characters of ``#*$%&|<>``; ``n_capitals``: A-Z;
      ``n_stops``: full stops; ``n_shouts``: exclamation marks
    * ``n_lines`` with a word; ``n_dup_lines``: those equal to an earlier one
    * ``n_repeat_words``: words in windows of five that stand in the text
      twice or more, the first time included
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, _SPACES, " " * len(_SPACES)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, _SPACES, "") != "")
    # Each step reads the arrays of the one before, so none is built twice.
    step = documents.select(
        "doc_id",
        (F.length(text) - _count(text, _SPACES)).cast("long").alias("word_chars"),
        _count(text, "#*$%&|<>").alias("n_symbols"),
        _count(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        _count(text, ".").alias("n_stops"),
        _count(text, "!").alias("n_shouts"),
        words.alias("words"),
        lines.alias("lines"),
    )
    window = F.transform(
        F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(*[F.element_at("words", i + k) for k in range(WINDOW)])
    )
    step = step.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > WINDOW, window).alias("windows"),
    ).drop("words", "lines")
    # Only texts with a repeated window are looked at closer: equal windows are neighbours once sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    step = step.withColumn("sorted", F.when(repeats, placed)).drop("windows")
    twice = F.filter(
        "sorted",
        lambda x, i: (x.h == F.get("sorted", i - 1).h) | (x.h == F.get("sorted", i + 1).h),
    )
    step = step.withColumn("n_repeat_words", F.coalesce(_covered(F.array_sort(F.transform(twice, lambda x: x["at"]))), F.lit(0)).cast("long"))
    return step.drop("sorted")
