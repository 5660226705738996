"""The toxicity model on made-up texts, and its parts against plain versions."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerostat.llm.toxicity import ToxicityModel, posterior_labels, score_toxicity, terms_of, train_toxicity_model
from aerostat.llm.words import text_blocks


def made_up(n, seed=0):
    """Texts of invented words; toxic ones have an invented insult, or two compounds of one."""
    rng = random.Random(seed)
    plain = ["".join(rng.choices("abdeilmnorstu", k=rng.randrange(2, 9))) for _ in range(600)]
    rows = []
    for k in range(n):
        text, toxic = rng.choices(plain, k=rng.randrange(5, 80)), int(rng.random() < 0.15)
        ends = rng.sample(["au", "ert", "il", "op", "ung", "y"], 3)
        if toxic:
            text += rng.choice([["Grobbix!"], ["vlaxen" + e for e in ends]])
        elif rng.random() < 0.1:
            text += ["vlaxen" + ends[0]]
        rng.shuffle(text)
        rows.append((k, " ".join(text), toxic))
    return rows


def test_held_out_texts(spark):
    rows = made_up(3000)
    labelled = [(i, t, x if i % 3 else None) for i, t, x in rows if i % 4]
    model = train_toxicity_model(spark.createDataFrame(labelled, "doc_id long, text string, toxic int"))
    assert {"grobb", "vlaxe"} <= {n[:5] for n in model.names}
    scored = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score int"), model)
    got = {r["doc_id"]: r["score"] for r in scored.collect()}
    aside = [(got[i] >= 0.3, x == 1) for i, _, x in rows if i % 4 == 0]
    assert sum(a == b for a, b in aside) >= 0.99 * len(aside)


def test_odd_texts_and_tables(spark, make):
    odd = [(1, None), (2, ""), (3, "!!!"), (4, "É中" * 70_000), (None, "grobbix"), (6, "a*b"), (6, "a*b")]
    nothing = train_toxicity_model(make([]).withColumn("toxic", F.lit(None).cast("int")))
    assert {r["score"] for r in score_toxicity(make(odd), nothing).collect()} == {0.5}
    clean = train_toxicity_model(make(odd).withColumn("toxic", F.lit(0)))
    assert all(r["score"] < 0.3 for r in score_toxicity(make(odd), clean).collect())
    model = train_toxicity_model(spark.createDataFrame(made_up(400), "doc_id long, text string, toxic int"))
    got = [(r["doc_id"], r["score"]) for r in score_toxicity(make(odd), model).collect()]
    assert len(got) == 7 and all(0 <= s <= 1 for _, s in got)
    assert dict(got)[None] > 0.3 > dict(got)[1] == dict(got)[2]
    assert score_toxicity(make([]), model).collect() == []


@pytest.mark.parametrize("texts", [["abcdef abcdex abc", "", "x1abcdef,Éabcdé abcdef"], [""], ["a"]])
def test_votes_count_different_words(texts):
    found = {}
    for _, data, offsets in text_blocks(pa.array(texts)):
        for text, term, _, start, stop in zip(*terms_of(data, offsets)):
            found.setdefault(bytes(data[start:stop]).decode(errors="ignore"), set()).add(int(term))
    if "abcd" not in found:
        assert not any(len(k) > 1 for k in found)
        return
    (start,) = found["abcd"]
    model = ToxicityModel(2, np.array([start, start]), np.array([1, 2]), ["abcd", "abcd"])
    votes = np.concatenate(list(model.votes(pa.array(texts))))
    # The last text has the beginning in one word, twice.
    assert votes[:, :2].tolist() == [[True, True], [False, False], [True, False]]


def test_repeated_voters_count_once():
    """Five copies of one voter say no more than the voter, so two others outweigh them."""
    rng = np.random.default_rng(1)
    truth = rng.random(6000) < 0.4
    voter = lambda right: np.where(rng.random(6000) < right, truth, ~truth)
    weak, a, b = voter(0.65), voter(0.85), voter(0.85)
    votes = np.column_stack([weak] * 5 + [a, b])
    labels = np.where(rng.random(6000) < 0.1, truth, -1)
    posterior = posterior_labels(votes, labels)
    contested = (labels < 0) & weak & ~a & ~b
    assert contested.any() and posterior[contested].max() < 0.5
