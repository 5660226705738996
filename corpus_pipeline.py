"""From raw documents to token ids: five stages, each written and read again as Parquet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.llm.bpe import encode_documents
from aerostat.llm.language_id import identify_language, train_language_model
from aerostat.llm.line_dedup import remove_shared_lines
from aerostat.llm.minhash_dedup import near_duplicates
from aerostat.llm.mixing import mix_sources
from aerostat.llm.queries import read, read_tokenizer
from aerostat.session import require_checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no recognisable language and sets ``lang`` to the recognised one."""
    found = identify_language(docs, train_language_model(docs)).where("lang_pred <> 'und'")
    found = found.select(F.col("doc_id").alias("_id"), "lang_pred").dropDuplicates(["_id"])
    return docs.join(found, docs.doc_id.eqNullSafe(F.col("_id"))).select(
        *[F.col("lang_pred").alias("lang") if c == "lang" else docs[c] for c in docs.columns]
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that stand on many sources."""
    return _counted(remove_shared_lines(docs).drop("n_lines_removed"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their weights, in training order."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turns texts into token ids."""
    return encode_documents(docs, read_tokenizer(spark))


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix),
    ("encode", encode),
]


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars`` as the texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents.

    What lies between them goes to the checkpoint folder.  Each stage's result
    is deleted once the next one is written; the last of them stays, since the
    returned table is read from it.
    """
    docs, folder = read(spark, sf_dir, "documents"), f"{require_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if k < len(STAGES) - 1:
            docs.write.parquet(f"{folder}/{k}")
            docs = spark.read.schema(docs.schema).parquet(f"{folder}/{k}")
            if k > 0:
                done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{k - 1}")
                done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(done, True)
    return docs
