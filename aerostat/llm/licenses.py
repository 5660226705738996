"""Licence notices in documents, found by their rarest words.

A positional index holds the words of known notices.  In a text only the
words that the fewest documents hold are looked up; those that agree on where a notice
would start point to a candidate, which counts if its key phrase stands there
word for word.  Its score is the share of the notice's words found in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.llm import words

#: Phrases that name a licence family, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
_GNU = "as published by the free software foundation either version"
_BSD = "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
#: Notices as (label, text, key phrase in it that must be there): the wording of licence texts and of the headers they ask for.
NOTICES = [
    ("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    ("agpl-3.0", f"under the terms of the gnu affero general public license {_GNU} 3 of the license", f"gnu affero general public license {_GNU} 3"),
    ("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license version 2 0"),
    ("apache-2.0", "spdx license identifier apache 2 0", "license identifier apache 2 0"),
    ("bsd", f"{_BSD} redistributions of source code must retain the above copyright notice", _BSD),
    ("bsd", f"{_BSD} 1 redistributions of source code must retain the above copyright notice", _BSD),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("gpl-2.0", f"under the terms of the gnu general public license {_GNU} 2 of the license or at your option any later version", f"gnu general public license {_GNU} 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("gpl-3.0", f"under the terms of the gnu general public license {_GNU} 3 of the license or at your option any later version", f"gnu general public license {_GNU} 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("lgpl-2.1", f"under the terms of the gnu lesser general public license {_GNU} 2 1 of the license", f"gnu lesser general public license {_GNU} 2 1"),
    ("lgpl-3.0", f"under the terms of the gnu lesser general public license {_GNU} 3 of the license", f"gnu lesser general public license {_GNU} 3"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
        "to deal in the software without restriction",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
]
#: Rarest words of each notice that are looked up.
ANCHORS = 2
_BREAK = np.array([b < 128 and not (48 <= b <= 57 or 97 <= b <= 122) for b in range(256)])


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    starts, ends, _ = words.word_bounds(data, np.array([0, len(data)]), _BREAK)
    return words.word_hashes(data, starts, ends)


def _hashed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    """Blocks of texts: their batch, the first one's row in it, the hashes of all words, and each text's first word."""
    for batch in batches:
        for begin, data, offsets in words.text_blocks(batch.column("text")):
            data = words.LOWER[data]
            starts, ends, first = words.word_bounds(data, offsets, _BREAK)
            yield batch, begin, words.word_hashes(data, starts, ends), first


def count_notice_words(documents: DataFrame) -> dict[int, int]:
    """In how many documents each word of the notices stands, by the word's hash; at most as many entries as they have words."""
    vocabulary = np.unique(np.concatenate([_hashes(text) for text in (*PHRASES, *(text for _, text, _ in NOTICES))]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for _, _, hashes, first in _hashed_texts(batches):
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            at = np.flatnonzero(vocabulary[place] == hashes)
            text = np.searchsorted(first, at, side="right") - 1
            total += np.bincount(np.unique(text * len(vocabulary) + place[at]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total)], names=["word", "n"])

    sums = documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(vocabulary[r["word"]]): r["n"] for r in sums.collect()}


class NoticeIndex:
    """Postings of the rarest words: which notice, and at which of its words.

    ``spread`` says in how many documents each word stands.
    """

    def __init__(self, spread: dict[int, int]) -> None:
        texts = [(label, phrase, phrase) for phrase, label in PHRASES.items()] + NOTICES
        self.labels = [label for label, _, _ in texts]
        self.words = [_hashes(text) for _, text, _ in texts]
        self.keys = []
        for (_, text, key), own in zip(texts, self.words, strict=True):
            at = len(_hashes(text[: text.index(key)]))
            self.keys.append((at, own[at : at + len(_hashes(key))]))
        # Anchors come from the key phrase, so every true notice has all of them.
        postings = []
        for notice, (at, key) in enumerate(self.keys):
            rarest = sorted(range(len(key)), key=lambda k: (spread.get(int(key[k]), 0), k))[:ANCHORS]
            postings += [(int(key[k]), notice, at + k) for k in rarest]
        postings.sort()
        self.tokens, self.notices, self.places = (np.array(c, dtype=t) for c, t in zip(zip(*postings, strict=True), (np.uint64, int, int), strict=True))

    def find(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Notices in the words of a block: number of the notice, first word of its key phrase, its size, score."""
        anchors, seen = np.unique(self.tokens), {}
        at = np.flatnonzero(np.isin(hashes, anchors))
        for word, h in zip(at.tolist(), hashes[at].tolist(), strict=True):
            for k in range(*np.searchsorted(self.tokens, np.array([h, h], np.uint64) + np.array([0, 1], np.uint64)).tolist()):
                start = (int(self.notices[k]), word - int(self.places[k]))
                seen[start] = seen.get(start, 0) + 1
        for (notice, start), votes in seen.items():
            offset, key = self.keys[notice]
            begin = start + offset
            if votes < min(ANCHORS, len(key)) or not np.array_equal(hashes[max(begin, 0) : begin + len(key)], key):
                continue
            own = self.words[notice]
            lead = max(-start, 0)
            there = hashes[start + lead : start + len(own)]
            yield notice, begin, len(key), float((there == own[lead : lead + len(there)]).mean() * len(there) / len(own))


def find_licenses(documents: DataFrame) -> DataFrame:
    """One row for each row of ``documents``: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case.  ``n_base`` counts the places of the phrases that name a
    licence family, ``first_word`` and ``last_word`` are the smallest and
    largest word number at which one starts, and ``base_labels`` are their
    families.  ``labels`` adds those of whole notices; both are distinct,
    sorted and joined by commas.  ``score`` is the best share of a notice's
    words found in place.  Null and empty texts have no words and no labels;
    repeated rows get equal results, and an empty table gives an empty one.
    """
    spread = count_notice_words(documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(spread)
        for batch, begin, hashes, first in _hashed_texts(batches):
            n = len(first) - 1
            places: list[list[int]] = [[] for _ in range(n)]
            base: list[set[str]] = [set() for _ in range(n)]
            more: list[set[str]] = [set() for _ in range(n)]
            score = np.zeros(n)
            for text in np.unique(np.searchsorted(first, np.flatnonzero(np.isin(hashes, index.tokens)), side="right") - 1).tolist():
                for notice, at, _, found in index.find(hashes[first[text] : first[text + 1]]):
                    if notice < len(PHRASES):
                        places[text].append(at)
                        base[text].add(index.labels[notice])
                    more[text].add(index.labels[notice])
                    score[text] = max(score[text], found)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(begin, n),
                    pa.array(np.diff(first), pa.int64()),
                    pa.array(list(map(len, places)), pa.int64()),
                    pa.array([min(p, default=None) for p in places], pa.int64()),
                    pa.array([max(p, default=None) for p in places], pa.int64()),
                    pa.array([",".join(sorted(x)) for x in base], pa.string()),
                    pa.array([",".join(sorted(x)) for x in more], pa.string()),
                    pa.array(score),
                ],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text")).mapInArrow(
        run, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
