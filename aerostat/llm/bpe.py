"""Byte-pair encoding of documents with a word-level lexicon, and decoding.

Frequent words are merged once, when the lexicon is compiled; in the texts
they are only looked up.  The lexicon is one file that every Python worker of
a machine maps into memory.  All other words go through the merges of the
vocabulary.  Token ids are those of a ``tokenizer.json`` file with a
lower-casing, word-end marking BPE model.
"""

from __future__ import annotations

import functools
import io
import json
import re
import unicodedata
import uuid
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from aerostat.llm import words
from aerostat.llm.lexicon import Lexicon
from aerostat.session import require_checkpoint_dir

_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Scripts with characters whose case or accents the tokenizers library and Python treat by different versions of Unicode.
_VERSIONED = re.compile("[\u07fd\u0860-\u08ff\u09fe\u0c3c\u0d3b\u0d3c\u0eba\u1715\u1ab0-\u1aff\u1c80-\u1c8f\u1dc0-\u1dff\ua7c0-\ua7ff\ua82c\U00010d00-\U0001efff]")
#: Words outside the lexicon whose ids a worker keeps before it starts anew.
MEMO_WORDS = 500_000


class Merges:
    """The merges of a tokenizer file, for single words and for texts with special tokens."""

    def __init__(self, tokenizer: str) -> None:
        spec = json.loads(tokenizer) | {"truncation": None, "padding": None}
        self.texts = Tokenizer.from_str(json.dumps(spec))
        self.words = Tokenizer.from_str(json.dumps(spec | {"normalizer": None, "added_tokens": []}))
        self.normalizer = self.texts.normalizer
        self.special = re.compile("|".join(re.escape(x["content"]) for x in spec["added_tokens"]) or "(?!)")
        self.tokens = [self.texts.id_to_token(i) for i in range(self.texts.get_vocab_size())]

    def normalise(self, text: str) -> str:
        """Composed letters, plain spaces, lower case letter by letter (so a final sigma stays an ordinary one)."""
        if text.isascii():
            return text.lower()
        if _VERSIONED.search(text):
            return self.normalizer.normalize_str(text)
        return _WIDE_SPACE.sub(" ", unicodedata.normalize("NFC", text)).replace("Σ", "σ").lower()

    def merge(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of normalised words, one after the other, and how many each word has."""
        if not new:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        found = self.words.encode_batch([new], is_pretokenized=True, add_special_tokens=False)[0]
        return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(new))


def frequent_words(documents: DataFrame, size: int) -> list[str]:
    """At most ``size`` of the most frequent words of all texts, in lower case; equally frequent words go together."""
    split = F.split(F.lower("text"), "[\t-\r ]+")
    counted = documents.select(F.explode(split).alias("word")).where("word <> ''").groupBy("word").agg(F.count("*").alias("n")).checkpoint()
    # Few frequencies occur, however many words there are, so only these are ranked.
    above = F.sum("words").over(Window.orderBy(F.desc("n")))
    frequencies = counted.groupBy("n").agg(F.count("*").alias("words")).withColumn("above", above)
    least = frequencies.where(F.col("above") <= size).agg(F.min("n")).first()[0]
    return [] if least is None else [r["word"] for r in counted.where(F.col("n") >= least).select("word").collect()]


def publish_lexicon(spark: SparkSession, merges: Merges, frequent: list[str]) -> str:
    """Compiles the words and their ids into one file that Spark hands to every executor; returns its name."""
    ordered = sorted({w for x in frequent for w in merges.normalise(x).split()}, key=str.encode)
    lexicon = Lexicon.build([w.encode() for w in ordered])
    flat, sizes = merges.merge(ordered)
    offsets = np.cumsum([0, *sizes])
    buffer = io.BytesIO()
    for array in (lexicon.classes, lexicon.arcs, lexicon.final, offsets, flat):
        np.lib.format.write_array(buffer, np.ascontiguousarray(array), allow_pickle=False)
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(require_checkpoint_dir(spark), name)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


def _mapped_arrays(path: str) -> Iterator[np.ndarray]:
    with open(path, "rb") as file:
        while file.peek(1):
            np.lib.format.read_magic(file)
            shape, _, dtype = np.lib.format.read_array_header_1_0(file)
            size = int(np.prod(shape)) * dtype.itemsize
            yield np.memmap(path, dtype, "r", file.tell(), shape) if size else np.zeros(shape, dtype)
            file.seek(size, io.SEEK_CUR)


class Encoder:
    """Encodes blocks of texts in a Python worker; keeps what it has merged."""

    def __init__(self, tokenizer: str, lexicon_path: str) -> None:
        self.merges = Merges(tokenizer)
        *lexicon, offsets, flat = _mapped_arrays(lexicon_path)
        self.lexicon, self.compiled = Lexicon(*lexicon), (np.asarray(offsets), np.asarray(flat))
        self.forget()

    def forget(self) -> None:
        self.memo: dict[bytes, int] = {}
        self.offsets, self.flat = self.compiled

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.memo) > MEMO_WORDS:
            self.forget()
        special = {k for k, t in enumerate(texts) if self.merges.special.search(t)}
        raw = [b"" if k in special else self.merges.normalise(t).encode() for k, t in enumerate(texts)]
        joined, bounds = b"".join(raw), np.cumsum([0, *map(len, raw)])
        data = np.frombuffer(joined, dtype=np.uint8)
        starts, ends, first = words.word_bounds(data, bounds)
        ranks = self.lexicon.ranks(data, starts, ends)
        # Words outside the lexicon are merged once and numbered after those in it.
        unseen, known, base = np.flatnonzero(ranks < 0), len(self.memo), len(self.compiled[0]) - 1
        spans = zip(starts[unseen].tolist(), ends[unseen].tolist(), strict=True)
        ranks[unseen] = [base + self.memo.setdefault(joined[a:b], len(self.memo)) for a, b in spans]
        flat, sizes = self.merges.merge([w.decode() for w in islice(self.memo, known, None)])
        self.flat = np.concatenate([self.flat, flat])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(sizes)])

        sizes = self.offsets[ranks + 1] - self.offsets[ranks]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.flat[np.arange(upto[-1]) + np.repeat(self.offsets[ranks] - upto[:-1], sizes)].astype("<u4").tobytes()
        cuts = (upto[first] * 4).tolist()
        out = [ids[a:b] for a, b in pairwise(cuts)]
        for k in special:
            out[k] = np.array(self.merges.texts.encode(texts[k], add_special_tokens=False).ids, "<u4").tobytes()
        return out


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer: str, lexicon: str) -> Encoder:
    return Encoder(tokenizer, SparkFiles.get(lexicon))


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= words.BLOCK_BYTES * 4:
            yield block
            block, size = [], 0
    if block:
        yield block


def encode_documents(documents: DataFrame, tokenizer: str, lexicon_words: int = 50_000) -> DataFrame:
    """Rows ``doc_id, n_tokens, token_ids``, one for each row of ``documents``.

    ``tokenizer`` is the text of the tokenizer file.  ``token_ids`` holds the
    ids as little-endian unsigned 32-bit integers, the layout that training
    jobs map into memory.  Special tokens are encoded where a text contains
    them, and none is added.  Null and empty texts have no tokens.
    """
    require_checkpoint_dir(documents.sparkSession)
    name = publish_lexicon(documents.sparkSession, Merges(tokenizer), frequent_words(documents, lexicon_words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer, name)
        for batch in batches:
            start = 0
            for block in _blocks(batch.column("text").fill_null("").to_pylist()):
                ids = encoder.encode(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(block)), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "n_tokens", "token_ids"],
                )
                start += len(block)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, token_ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with a last column ``decoded``: the tokens of ``token_ids``, a space between each two.

    The vocabulary has no rule that joins tokens again, so word ends stay
    visible as in the vocabulary.  No ids, or null, give an empty text.  An
    existing column ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Merges(tokenizer).tokens
        for batch in batches:
            for k in range(0, len(batch), 64):
                part = batch.slice(k, 64)
                texts = [" ".join(map(tokens.__getitem__, np.frombuffer(x or b"", dtype="<u4").tolist())) for x in part.column("token_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "decoded"])

    schema = StructType([*encoded.schema.fields, StructField("decoded", StringType())])
    return encoded.mapInArrow(run, schema)
