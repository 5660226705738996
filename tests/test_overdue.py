"""The list of overdue replies, fed file by file in different orders, against a batch join."""

import os

import pytest
from pyspark.sql import functions as F

from aerostat.operators.replies import FLIGHT_KEY, valid_replies
from aerostat.sources import read_fetches, read_listing
from aerostat.streaming.overdue import stream_overdue_replies
from tests.compare import spark_rows


def overdue(spark, folder):
    replies = valid_replies(read_fetches(spark, folder)).select(*FLIGHT_KEY, "fetched_at").alias("r")
    listed = read_listing(spark, folder).select(*FLIGHT_KEY, "polled_at").distinct().alias("l")
    in_time = "l.snapshot_id = r.snapshot_id AND l.flight_id = r.flight_id AND r.fetched_at BETWEEN l.polled_at AND l.polled_at + INTERVAL 30 MINUTES"
    return spark_rows(listed.join(replies, F.expr(in_time), "left_anti"))


@pytest.mark.parametrize("newest_first", [True, False])
def test_any_landing_order_and_restarts(spark, odd, scratch, newest_first):
    """Half of the files land before the first run, the others before the second."""
    landed = os.path.join(scratch, "landed")
    tables = {"flight_listing": (read_listing(spark, odd), "polled_at"), "detail_fetches": (read_fetches(spark, odd), "fetched_at")}
    for half in (0, 1):
        for name, (table, time) in tables.items():
            middle = table.agg(F.expr(f"percentile_approx({time}, 0.5)")).first()[0]
            late = F.col(time) >= F.lit(middle)
            table.where(late if newest_first == (half == 0) else ~late).repartition(2).write.mode("append").parquet(f"{landed}/{name}.parquet")
        got = stream_overdue_replies(spark, landed, f"{scratch}/state", files_per_batch=1)
        assert spark_rows(got) == overdue(spark, landed)
    assert spark_rows(stream_overdue_replies(spark, landed, f"{scratch}/state")) == overdue(spark, odd)
    running = stream_overdue_replies(spark, landed, f"{scratch}/state", now="2026-03-02 00:10:00")
    assert running.count() == 0
