"""Streaming readers for landed tables."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from aerostat.sources.tables import SCHEMAS, table_path


def _is_single_local_file(path: str) -> bool:
    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        return False
    return os.path.isfile(parsed.path if parsed.scheme else path)


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream with its declared schema.

    A table stored as a folder of files is streamed file by file as files
    land.  A table stored as one file is streamed from its folder with a file
    name filter, so the source still tracks it in its checkpoint.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_single_local_file(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)
    return reader.parquet(path)
