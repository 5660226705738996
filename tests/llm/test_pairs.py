"""Near-duplicate documents and vectors against comparing all pairs."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from aerostat.llm.components import connected_components
from aerostat.llm.embedding_dedup import near_duplicate_vectors
from aerostat.llm.minhash_dedup import near_duplicates


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return set(zip(*[words[k:] for k in range(size)], strict=False))


def edited_copies(rng, n, words, edits):
    base = [f"w{rng.randrange(5000)}" for _ in range(words)]
    for _ in range(n):
        copy = list(base)
        for _ in range(rng.randrange(edits)):
            copy[rng.randrange(words)] = f"x{rng.randrange(5000)}"
        yield " ".join(copy)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 150)] + [(7, 7), (None, 3)]
    for small in (0, 1000):
        found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), small).collect()}
        assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 150), 100)}


def test_near_duplicates_are_those_of_all_pairs(make):
    rng = random.Random(3)
    texts = [*edited_copies(rng, 60, 80, 14), *edited_copies(rng, 20, 30, 5), *edited_copies(rng, 8, 2000, 300)]
    texts += ["one", "One", "one two", "", None, " \n ", "ONE\ttwo", "É a", "é a", *[texts[0]] * 5]
    rows = list(enumerate(texts, 10))
    for size in (2, 5):
        sets = {k: shingles(t, size) for k, t in rows}
        links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        want = smallest_reachable(sets, links)
        got = near_duplicates(make(rows), size).collect()
        assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
            (k, len(s), want[k], want[k] == k) for k, s in sets.items()
        }


def test_pairs_among_many_pages_of_one_template(make):
    # Pages 2k and 2k + 1 share 267 of 333 words (0.80), all others 261 of 339 (0.77).
    template = [f"t{k}" for k in range(261)]
    rows = [(k, " ".join(template + [f"p{k // 2}.{j}" for j in range(6)] + [f"own{k}.{j}" for j in range(33)])) for k in range(1200)]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(make(rows), 1).collect()}
    assert got == {k: k - k % 2 for k in range(1200)}


def test_rows_without_id_and_empty_tables(make):
    rows = near_duplicates(make([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates(make([])).collect() == []


def test_vector_links_are_those_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    spread = np.repeat(rng.normal(size=(12, 16)), 25, axis=0) + rng.normal(size=(300, 16)) * np.linspace(0, 0.5, 300)[:, None]
    rows = [(k, [float(x) for x in v], 1) for k, v in enumerate(spread)] + [(300, spread[0].tolist(), 1), (301, (spread[1] * 3).tolist(), 1)]
    odd = [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, [1.0, None] * 8, 1), (404, [1.0], 1), (405, [], 1)]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    want = smallest_reachable(range(len(rows)), np.argwhere(linked).tolist())
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(vectors, cell_rows=60).collect()}
    assert got == {k: (int(linked[k].sum()), want[k], want[k] == k) for k in range(len(rows))} | {k: (0, k, True) for k, _, _ in odd}
    assert near_duplicate_vectors(vectors.where(F.lit(False))).collect() == []


def test_vector_links_across_a_hundred_cells(spark):
    rng = np.random.default_rng(2)
    one, other = rng.normal(size=(2, 3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    both = np.stack([one, 0.905 * one + np.sqrt(1 - 0.905**2) * other], axis=1).reshape(6000, 64)
    linked = both @ both.T >= 0.9
    assert linked.sum() == 12000
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(both)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(vectors, cell_rows=60).collect()}
    assert got == {k: (1, k - k % 2) for k in range(6000)}
