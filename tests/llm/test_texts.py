"""Operators on single texts against plain Python versions, and the pipeline as a whole."""

import os
import random
import re
from collections import Counter

import pytest

from aerostat.llm.bpe import Merges, decode_documents, encode_documents
from aerostat.llm.language_id import identify_language, train_language_model
from aerostat.llm.lexicon import Lexicon
from aerostat.llm.licenses import find_licenses
from aerostat.llm.line_dedup import remove_shared_lines
from aerostat.llm.mixing import mix_sources, mixing_plan
from aerostat.llm.passage_dedup import remove_repeated_passages
from aerostat.llm.quality_model import score_quality, text_statistics, train_quality_model
from aerostat.llm.quality_rules import filter_by_rules
from aerostat.llm.text_stats import with_text_statistics

ODD = [None, "", " \t\n", "a", "\n\n", "É ß\x0b中 😀", "a b c d e a b c d e", "x " * 3000, "#1 <b> | & %\n#1 <b> | & %\n a"]


def test_lines_on_many_sources_go(make):
    rows = [(k, f"own text number {k} which is longer\nShared  line\nrare {k % 2}", None, f"s{k % 12}") for k in range(24)]
    rows += [(100, "shared line", None, "s1"), (101, None, None, None), (102, "", None, "s1"), (103, " SHARED line \nown words here", None, None)]
    got = {r["doc_id"]: (r["text"], r["n_lines_removed"]) for r in remove_shared_lines(make(rows), min_sites=12).collect()}
    assert got[5] == ("own text number 5 which is longer\nrare 1", 1)
    # A document of nothing but shared lines is a copy and stays whole.
    assert got[100] == ("shared line", 0) and got[101] == (None, 0) and got[102] == ("", 0)
    assert got[103] == ("own words here", 1)
    assert remove_shared_lines(make([])).columns[-1] == "n_lines_removed" and remove_shared_lines(make([])).count() == 0


def test_shared_lines_go_from_a_document_that_is_mostly_shared(make):
    menu = "home and news\nall our products\nterms of use\nwrite to us"
    rows = [(k, f"{menu}\nown {k}", None, f"s{k}") for k in range(12)] + [(100, f"{menu}\n \n", None, "s1")]
    got = {r["doc_id"]: (r["text"], r["n_lines_removed"]) for r in remove_shared_lines(make(rows)).collect()}
    assert got == {k: (f"own {k}", 4) for k in range(12)} | {100: (f"{menu}\n \n", 0)}


def test_later_copies_of_a_passage_go(make):
    first, second = " ".join(f"w{k}" for k in range(30)), " ".join(f"v{k}" for k in range(30))
    rows = [(2, f"intro\n{first}\n\n{second}\nend"), (1, f"{first}\n{second}"), (3, f"{first}\nalone"), (4, None), (5, ""), (None, f"é\n{first}\n{second.upper()}")]
    got = {r["doc_id"]: r for r in remove_repeated_passages(make(rows)).collect()}
    assert got[1]["removed"] == [] and got[3]["text"] == f"{first}\nalone" and got[4]["text"] is None and got[5]["text"] == ""
    assert got[2]["text"] == "intro\n\nend" and got[2]["n_words_removed"] == 60
    assert [rows[0][1][s:s + n] for s, n in got[2]["removed"]] == [first, second]
    assert got[None]["text"] == "é"
    assert remove_repeated_passages(make([])).count() == 0


def test_a_passage_inside_longer_lines_goes(make):
    shared = " ".join(f"w{k}" for k in range(51))
    rows = [(1, f"one two {shared} three"), (2, f"top\nfour {shared.upper()} five six\nend"), (3, f"seven {shared[:-8]} eight"), (4, "x " * 120)]
    got = {r["doc_id"]: r for r in remove_repeated_passages(make(rows)).collect()}
    assert got[1]["text"] == rows[0][1] and got[3]["text"] == rows[2][1]
    assert got[2]["text"] == "top\nfour five six\nend" and got[2]["n_words_removed"] == 51
    assert got[2]["removed"] == [(9, len(shared) + 1)]
    # The first 50 words are the first occurrence and stay.
    assert got[4]["text"] == "x " * 50 and got[4]["n_words_removed"] == 70


def test_repeated_passages_equal_a_plain_search(spark):
    """Pieces of few words put together at random, so that passages overlap, repeat within a text and differ at their ends."""
    rng, size = random.Random(8), 6
    pieces = [[rng.choice("abcdefgh") * rng.randrange(1, 3) for _ in range(rng.randrange(2, 14))] for _ in range(12)]
    texts = {k: [w for _ in range(rng.randrange(6)) for w in rng.choice(pieces) + rng.choices("xyz", k=rng.randrange(3))] for k in range(150)}
    seen, gone = {}, {k: set() for k in texts}
    for k, text in texts.items():
        for at in range(len(text) - size + 1):
            first = seen.setdefault(tuple(text[at : at + size]), (k, at))
            if first[0] != k or at >= first[1] + size:
                gone[k].update(range(at, at + size))
    rows = [(k, " ".join(t), "x") for k, t in texts.items()]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, _row string").repartition(4), size)
    assert got.columns == ["doc_id", "text", "_row", "removed", "n_words_removed"]
    for r in got.collect():
        assert r["text"].split() == [w for at, w in enumerate(texts[r["doc_id"]]) if at not in gone[r["doc_id"]]]
        assert r["n_words_removed"] == len(gone[r["doc_id"]])


def test_each_source_meets_its_target(make):
    rng = random.Random(2)
    rows = [(k, "w " * rng.randrange(60), None, rng.choice(["a", "a", "a", "b", "c", None])) for k in range(400)] + [(900, None, None, "a")]
    plan = mixing_plan(make(rows)).collect()
    total, taken, target, size = sum(r["size"] for r in plan), Counter(), {}, {}
    for r in plan:
        taken[r["source"]] += r["taken"]
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
        assert 0 <= r["taken"] <= 2 * r["size"] and len(r["positions"]) == -(-r["taken"] // max(r["size"], 1))
        assert all(0 <= p <= 1 for p in r["positions"])
    # In training order, documents that aren't taken last.
    due = [r["positions"][0] if r["positions"] else 2 for r in plan]
    assert due == sorted(due) and 2 in due
    assert abs(sum(target.values()) - 1.5 * total) < 1e-6 * total
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * size[s] for s in target)
    assert sorted(plan) == sorted(mixing_plan(make(rows[::-1])).collect())
    mixed = mix_sources(make(rows))
    assert mixed.columns == make(rows).columns and mixed.count() == sum(len(r["positions"]) for r in plan)
    assert mixing_plan(make([])).count() == 0 and mix_sources(make([])).count() == 0


def test_languages_of_held_out_texts(make):
    # Made-up words from two small sets of syllables.
    rng, syllables = random.Random(4), {"aa": ["ka", "to", "mi"], "bb": ["schu", "ger", "ßen"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 6))) for _ in range(20))
    rows = [(k, text(lang), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    model = train_language_model(make(rows))
    odd = [(100, None), (101, "12 — !"), (102, ""), (None, "kakato"), (104, "中")]
    got = {r["doc_id"]: r for r in identify_language(make([(k, text(lang)) for k, lang in enumerate(["aa", "bb"] * 20)] + odd), model).collect()}
    assert all(got[k]["lang_pred"] == "ab"[k % 2] * 2 and 0.5 < got[k]["score"] <= 1 for k in range(40))
    assert [got[k]["lang_pred"] for k in (100, 101, 102, None)] == ["und"] * 3 + ["aa"] and got[104]["lang_pred"] in ("aa", "bb")
    assert {r["lang_pred"] for r in identify_language(make(rows), train_language_model(make([]))).collect()} == {"und"}


def test_lexicon_ranks_words_and_shares_endings():
    import numpy as np

    words = sorted({f"{a}{b}".encode() for a in ("", "un", "re", "é") for b in ("do", "doing", "done", "x")})
    lexicon = Lexicon.build(words)
    assert len(lexicon.final) < 20
    tried = [*words, b"d", b"undoingg", b"zz"]
    data, ends = np.frombuffer(b"".join(tried), np.uint8), np.cumsum([len(w) for w in tried])
    assert lexicon.ranks(data, ends - [len(w) for w in tried], ends).tolist() == [*range(len(words)), -1, -1, -1]


def test_token_ids_are_those_of_the_tokenizers_library(make):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import numpy as np
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        spec = file.read()
    library, rng = Tokenizer.from_str(spec), random.Random(6)
    letters = [*"abAB \n\t.,'sStT12#", "é", "É", "Σ", "ς", "İ", "J̌", "\xa0", " ", "\x1c", "中", "😀", "<|endoftext|>", "'re"]
    texts = [*ODD, *["".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(400)]]
    rows = decode_documents(encode_documents(make(list(enumerate(texts))), spec, lexicon_words=50), spec).collect()
    for r in rows:
        want = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == want and r["n_tokens"] == len(want)
        assert r["decoded"] == library.decode(want, skip_special_tokens=False)
    assert len(rows) == len(texts) and encode_documents(make([]), spec).count() == 0


def test_every_character_is_normalised_as_by_the_tokenizers_library():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        merges = Merges(file.read())
    for code in [*range(0xD800), *range(0xE000, 0x110000)]:
        # Alone, and among accents that compose with a neighbour or change places.
        text = "{0} É{0} e{0}\u0301 á{0}\u0323".format(chr(code))
        assert re.split("[\t-\r ]+", merges.normalise(text)) == re.split("[\t-\r ]+", merges.normalizer.normalize_str(text)), hex(code)


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics(make):
    rng = random.Random(8)
    texts = [*ODD, *["".join(rng.choices("ab \n|.", weights=[5, 3, 6, 1, 1, 1], k=200)) for _ in range(50)]]
    for r in with_text_statistics(make(list(enumerate(texts)))).collect():
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_statistics(texts[r["doc_id"]])


def prose(rng):
    return ". ".join(" ".join(f"w{rng.randrange(900)}" for _ in range(9)) for _ in range(8)) + "."


def noisy(rng):
    # Made-up junk: symbols behind every word, or shouting.
    text = prose(rng)
    return text.replace(" ", "*** ") if rng.random() < 0.5 else text.upper().replace(" ", "!! ")


def test_rules_and_classifier_tell_noise_from_prose(make):
    rng = random.Random(9)
    rows = [(k, noisy(rng) if k % 5 == 0 else prose(rng)) for k in range(300)]
    odd = list(enumerate(ODD, 1000))
    kept = {r["doc_id"]: r["kept"] for r in filter_by_rules(make(rows + odd)).collect()}
    assert all(kept[k] == (k % 5 != 0) for k, _ in rows) and not any(kept[k] for k, _ in odd)
    assert filter_by_rules(make([])).count() == 0

    statistics = text_statistics(make(rows + odd))
    labels = make([]).sparkSession.createDataFrame([(k, int(k % 5 != 0)) for k in range(200)] + [(1000, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(statistics, train_quality_model(statistics.join(labels, "doc_id"))).collect()}
    assert len(scores) == len(rows) + len(odd) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[k] >= 0.5) == (k % 5 != 0) for k in range(200, 300)) >= 97
    unlabelled = score_quality(statistics, train_quality_model(statistics.join(labels.limit(0), "doc_id")))
    assert {r["score"] for r in unlabelled.collect()} == {0.5}


def test_a_rule_that_nearly_all_texts_pass_does_not_outvote_another(make):
    rng = random.Random(12)
    rows = [(k, re.sub("[0-9]", lambda x: "abcdefghij"[int(x[0])], prose(rng))) for k in range(400)]
    rows = [(k, text.upper() if k % 5 == 0 else text) for k, text in rows]
    assert all(r["kept"] == (r["doc_id"] % 5 != 0) for r in filter_by_rules(make(rows)).collect())


def test_licence_phrases_and_notices(make):
    texts = ["Under the GNU General\nPublic License, version 3.", "MIT licensed", "mit license; MIT-License! cc BY-NC", "gnu general license", *ODD]
    got = {r["doc_id"]: r for r in find_licenses(make(list(enumerate(texts)))).collect()}
    assert (got[0]["n_base"], got[0]["first_word"], got[0]["base_labels"], got[0]["labels"]) == (1, 2, "gpl", "gpl,gpl-3.0")
    assert (got[2]["n_base"], got[2]["first_word"], got[2]["last_word"], got[2]["base_labels"], got[2]["labels"]) == (3, 0, 4, "cc-by,mit", "cc-by,cc-by-nc,mit")
    for k in (1, 3, *range(4, len(texts))):
        assert (got[k]["n_base"], got[k]["first_word"], got[k]["labels"], got[k]["score"]) == (0, None, "", 0.0)
    assert got[3]["n_words"] == 3 and find_licenses(make([])).count() == 0


HEADERS = {
    "gpl,gpl-3.0": """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version. */""",
    "gpl,gpl-2.0": """# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or""",
    "lgpl,lgpl-2.1": """under the terms of the GNU Lesser General Public License as published by
the Free Software Foundation; either version 2.1 of the License, or""",
    "apache,apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.',
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice""",
    "mpl,mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "": "This program is free software as published by the Foundation, either version 3 of it; permission is granted to any person.",
}


def test_usual_headers_get_their_labels(make):
    rows = [(k, f"// Copyright someone\n{text}\nint x;") for k, text in enumerate(HEADERS.values())]
    got = {r["doc_id"]: r for r in find_licenses(make(rows + list(enumerate(ODD, 100)))).collect()}
    assert [got[k]["labels"] for k in range(len(rows))] == list(HEADERS)
    assert got[0]["score"] == got[3]["score"] == got[5]["score"] == 1


def test_licence_phrases_equal_a_plain_search(make):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    rng, parts = random.Random(3), "GNU gnu General general Public public license License apache cc by mit é a9".split()
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", "-", ", ", "_", ""]) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [" ".join([*phrases] * 40), "word " * 40_000 + "MIT License"]
    for r in find_licenses(make(list(enumerate(texts)))).collect():
        text = re.sub("[A-Z]", lambda x: x[0].lower(), texts[r["doc_id"]])
        found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text)
        at = sorted((k, label) for p, label in phrases.items() for k in range(len(found)) if found[k : k + len(p.split())] == p.split())
        want = (len(found), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({x for _, x in at})))
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == want


def test_pipeline_runs_on_odd_and_empty_documents(spark, tmp_path, make):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    rng = random.Random(10)
    rows = [(k, prose(rng), "en", f"s{k % 3}") for k in range(30)] + [(100 + k, t, None, None) for k, t in enumerate(ODD)]
    for name, part in (("some", rows), ("none", [])):
        make(part).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        result = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        assert result.columns == ["doc_id", "n_tokens", "token_ids"] and (result.count() > 20) == bool(part)
