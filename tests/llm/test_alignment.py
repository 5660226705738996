"""Token alignment against a plain version that looks at every pair of tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from aerostat.llm import alignment
from aerostat.llm.alignment import Aligner, align_tokens


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def plain(texts, files):
    """What every text gives, from the tokenizers' own libraries and one loop over all token pairs of a group."""
    first, second = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    characters = {c: b for b, c in _characters().items()}
    rows, seen = [], Counter()
    for text in texts:
        rows.append(([], [], []))
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        a_bytes = [bytes(characters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            continue
        groups, x, y, i, j = [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if x <= y and i < len(a):
                x, i = x + len(a_bytes[i]), i + 1
                groups[-1][0].append(a[i - 1])
            else:
                y, j = y + len(b_bytes[j]), j + 1
                groups[-1][1].append(b[j - 1])
            if x == y:
                groups.append(([], []))
        groups.pop()
        rows[-1] = (a, b, groups)
        seen.update({(p, q) for g in groups for p in g[0] for q in g[1]})
    most = defaultdict(int)
    for (p, _), n in seen.items():
        most[p] = max(most[p], n)
    out = []
    for a, b, groups in rows:
        links = [(p, q) for g in groups for p in g[0] for q in g[1]]
        written = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        out.append((len(a), len(b), len(groups), len(links), sum(seen[x] == most[x[0]] for x in links), sum(seen[x] for x in links), digest))
    return out


def _characters():
    """Byte to character, by the rule that non-printable bytes move up in order."""
    moved, out = 0, {}
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            out[b] = chr(b)
        else:
            out[b] = chr(256 + moved)
            moved += 1
    return out


ODD = [
    None, "", " ", "\n\n \t", "a", "▁ changed by one of them", "<|endoftext|> and </s> are text", "é ß 中文 \U0001f600‍\U0001f600 \x00", "=" * 5000,
    "don't  do   that\r\n", "ﬁx ｆｕｌｌ", "x" * 3000 + "中" * 2000,
]


@pytest.mark.parametrize("many", [alignment.MANY_LINKS, 2])
def test_equals_a_plain_version(make, files, monkeypatch, many):
    rng = random.Random(1)
    letters = "abcdeéß中 \n.,'0159ABC  "
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(80)] + ["the same text"] * 3
    # Several blocks and, at the lower limit, groups linked id by id.
    monkeypatch.setattr(alignment, "BLOCK_CHARACTERS", 1500)
    monkeypatch.setattr(alignment, "MANY_LINKS", many)
    got = {r["doc_id"]: tuple(r)[1:] for r in align_tokens(make(list(enumerate(texts))), *files).collect()}
    assert [got[k] for k in range(len(texts))] == plain(texts, files)


def test_an_empty_table(make, files):
    assert align_tokens(make([]), *files).collect() == []


def test_ids_equal_those_of_the_file_for_every_character(files):
    """Each character after a letter, after a space and before a digit."""
    aligner, library = Aligner(*files), Tokenizer.from_str(files[0])
    library.encode_special_tokens = True
    texts = []
    for start in range(0, 0x30000, 512):
        points = [chr(c) for c in range(start, start + 512) if not 0xD800 <= c < 0xE000]
        texts.append("".join(f"a{c} {c}{c}1" for c in points))
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    different = [k for k, t in enumerate(texts) if aligner.encode_bytes(t) != want[k]]
    assert different == []


def test_very_long_runs(files):
    aligner = Aligner(*files)
    for text in (" " * 300_000, "a\n" + "\n" * 200_000 + "b", "ab" * 200_000):
        first, second = aligner.encode(text)
        cuts = aligner.cuts(first, second)
        assert first and cuts[0][-1] == len(first) and cuts[1][-1] == len(second)


def test_bytes_of_taken_tokens():
    table = pa.array([b"", b"a", b" bc", "é".encode()], pa.large_binary())
    for ids in ([], [0], [2], [3, 0, 2, 2, 1]):
        joined = alignment._joined(table, np.array(ids, dtype=np.int64))
        assert joined.to_pybytes() == b"".join(table[i].as_py() for i in ids)
