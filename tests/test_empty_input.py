"""Every job on empty landed tables returns an empty, typed result instead of failing."""

import inspect
import os

import pytest

from aerostat.plans import jobs
from aerostat.sources.tables import SCHEMAS

# Jobs that summarise what they wrote (one row per report folder) even for empty input.
WRITES_SUMMARY = {"export_report_csv", "snapshot_report_run"}
JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if list(inspect.signature(fn).parameters) == ["spark", "folder"] and not name.startswith("_")
)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_folder, name):
    out = getattr(jobs, name)(spark, empty_folder)
    rows = out.collect()
    if name in WRITES_SUMMARY:
        assert all(r.rows == 0 for r in rows)
    else:
        assert rows == []
    assert out.columns
