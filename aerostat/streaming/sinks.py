"""Idempotent sinks for ``foreachBatch``: keyed upserts and exactly-once appends.

A micro-batch may be replayed after a failure with the same batch id.  Every
sink here writes a batch into its own folder ``batch=<id>`` with overwrite,
so a replay replaces what the failed attempt left and nothing is doubled.

``KeyedTable`` keeps a table as a change log: the current row of a key is its
row from the latest batch that wrote the key (``replace_groups`` makes the
latest batch replace every row of a key, for keys with several rows).
``AppendLog`` is the plain union of all batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from aerostat.operators.ranking import pick_per_group

BATCH = "batch"


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH}={batch_id:012d}"


class AppendLog:
    """All rows written by any batch, each batch written once."""

    def __init__(self, path: str, schema: StructType):
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(_batch_folder(self.path, batch_id))

    def _raw(self, spark: SparkSession) -> DataFrame:
        with_batch = StructType([*self.schema.fields, StructField(BATCH, LongType())])
        try:
            return spark.read.option("basePath", self.path).schema(with_batch).parquet(self.path)
        except AnalysisException:
            return spark.createDataFrame([], with_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._raw(spark).drop(BATCH)

    def read_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows of the batches before ``batch_id`` (a replayed batch never sees itself)."""
        return self._raw(spark).where(F.col(BATCH) < batch_id).drop(BATCH)


class KeyedTable(AppendLog):
    """A table upserted by key: each key shows the rows of the latest batch that wrote it.

    Every ``merge_every`` batches the current rows are written together below
    ``<path>_merged``, so a read takes these and the few batches since,
    however long the stream has run.  Nothing is deleted: batches up to the
    newest number in ``<path>_merged/finished`` may be removed at any time.
    """

    def __init__(self, path: str, schema: StructType, key: Sequence[str], replace_groups: bool = False, merge_every: int = 20):
        super().__init__(path.rstrip("/"), schema)
        self.key = list(key)
        self.replace_groups = replace_groups
        self.merge_every = merge_every

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df, batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            spark, merged = df.sparkSession, f"{self.path}_merged"
            # A replayed batch starts from the merge before it, never from the one it rewrites.
            self._current(self._since(spark, batch_id).where(F.col(BATCH) <= batch_id)).write.mode("overwrite").parquet(_batch_folder(merged, batch_id))
            finished = spark.range(batch_id, batch_id + 1, numPartitions=1).toDF(BATCH)
            finished.write.mode("append").parquet(f"{merged}/finished")

    def _since(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The rows of the newest merge (before the batch ``before``) and of the batches after it."""
        merged, rows = f"{self.path}_merged", self._raw(spark)
        try:
            finished = spark.read.schema(f"{BATCH} long").parquet(f"{merged}/finished")
        except AnalysisException:
            return rows
        newest = (finished if before is None else finished.where(F.col(BATCH) < before)).agg(F.max(BATCH)).first()[0]
        if newest is None:
            return rows
        base = spark.read.schema(self.schema).parquet(_batch_folder(merged, newest)).withColumn(BATCH, F.lit(newest).cast("long"))
        return base.unionByName(rows.where(F.col(BATCH) > newest))

    def _current(self, rows: DataFrame) -> DataFrame:
        cols = self.schema.fieldNames()
        if not self.replace_groups:
            keep = [c for c in cols if c not in self.key]
            return pick_per_group(rows, self.key, [-F.col(BATCH)], keep).select(*cols)
        latest = rows.groupBy(*self.key).agg(F.max(BATCH).alias("_latest"))
        return rows.join(latest, self.key).where(F.col(BATCH) == F.col("_latest")).select(*cols)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._current(self._since(spark))

    def read_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table as it was before the batch ``batch_id``."""
        return self._current(self._since(spark, batch_id).where(F.col(BATCH) < batch_id))
