"""The corpus operators applied to the tables of a folder, with the settings of a production run."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.llm.alignment import align_tokens
from aerostat.llm.bpe import decode_documents, encode_documents
from aerostat.llm.clustering import cluster_vectors
from aerostat.llm.embedding_dedup import near_duplicate_vectors
from aerostat.llm.language_id import identify_language, train_language_model
from aerostat.llm.licenses import find_licenses
from aerostat.llm.line_dedup import remove_shared_lines
from aerostat.llm.minhash_dedup import near_duplicates
from aerostat.llm.mixing import mixing_plan
from aerostat.llm.passage_dedup import remove_repeated_passages
from aerostat.llm.quality_model import score_quality, text_statistics, train_quality_model
from aerostat.llm.quality_rules import filter_by_rules
from aerostat.llm.toxicity import score_toxicity, train_toxicity_model

#: One document in so many is held out from training, by a checksum of its id.
HELD_OUT = 5

#: For toxicity: the divisor of the checksum, and the remainder that is held out.
TOXIC_HELD_OUT = (4, 2)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0


def read_tokenizer(spark: SparkSession, folder: str | None = None) -> str:
    """The text of the word-level BPE tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match in every document; files from ``$TOKENIZER_DIR``."""
    files = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(files, "byte_bpe_50k.json"), encoding="utf-8") as first, open(os.path.join(files, "piece_bpe_32k.model"), "rb") as second:
        return align_tokens(read(spark, folder, "documents"), first.read(), second.read())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and which document of each group stays."""
    return near_duplicates(read(spark, folder, "documents"), shingle_words=2)


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the lines that stand on many sources."""
    return remove_shared_lines(read(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without passages of 50 words or more that an earlier document has, and where those stood."""
    return remove_repeated_passages(read(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    tokenizer = read_tokenizer(spark)
    decoded = decode_documents(encode_documents(read(spark, folder, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, and when in training."""
    return mixing_plan(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    documents = read(spark, folder, "documents")
    model = train_language_model(documents.where(~held_out()))
    found = identify_language(documents, model)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones that aren't held out."""
    statistics = text_statistics(read(spark, folder, "documents"))
    labels = read(spark, folder, "labels").where(~held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    scored = score_quality(statistics, train_quality_model(statistics.join(labels, "doc_id")))
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")
    )


def rule_filtered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay when quality rules vote, with the counts that the base rules use."""
    return filter_by_rules(read(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more, and which vector of each group stays."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    return find_licenses(read(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors in 40 clusters, with how tight each cluster is."""
    return cluster_vectors(read(spark, folder, "embeddings"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from documents that aren't held out."""
    documents = read(spark, folder, "documents")
    divisor, remainder = TOXIC_HELD_OUT
    aside = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == remainder, F.lit(False))
    labels = read(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = train_toxicity_model(documents.where(~aside).select("doc_id", "text").join(labels, "doc_id", "left"))
    return score_toxicity(documents, model).select(
        "doc_id", aside.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")
    )
