"""The snapshot report: ten analyses of the flights table, written as CSV folders.

``build_report`` returns the ten lazy results keyed by report name;
``write_report`` writes each one as headed CSV files, one per poll, in its own
folder, replacing the previous run's files; ``run_snapshot_report`` does the
whole run from landed tables.  The flights table is persisted once and shared
by all ten results, then released.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from aerostat.operators import cleaning, snapshot_analyses as S
from aerostat.operators.completeness import snapshot_completeness
from aerostat.sources import read_fetches, read_listing, read_snapshots

# Report names and the order they are written in.
REPORTS = (
    "busiest_airline",
    "continent_pair_airline_counts",
    "longest_route",
    "avg_route_distance_by_continent",
    "manufacturer_counts",
    "model_counts",
    "top_models_by_origin_country",
    "top_destination_by_continent",
    "airport_inout_difference",
    "avg_speed_by_continent",
)


def build_report(flights: DataFrame) -> dict[str, DataFrame]:
    """The ten snapshot analyses of ``flights`` (lazy), sharing one routes table."""
    routes = S.route_distances(flights)
    return {
        "busiest_airline": S.busiest_airline(flights),
        "continent_pair_airline_counts": S.continent_pair_airline_counts(flights),
        "longest_route": S.longest_route(routes),
        "avg_route_distance_by_continent": S.avg_route_distance_by_continent(routes),
        "manufacturer_counts": S.manufacturer_counts(flights),
        "model_counts": S.model_counts(flights),
        "top_models_by_origin_country": S.top_models_by_origin_country(flights),
        "top_destination_by_continent": S.top_destination_by_continent(flights),
        "airport_inout_difference": S.airport_inout_difference(flights),
        "avg_speed_by_continent": S.avg_speed_by_continent(flights),
    }


#: White space, quotes and line breaks in names survive writing and reading.
CSV_OPTIONS = {
    "header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}

#: On local disks Hadoop keeps a hidden checksum file beside each file and, without its native library, starts a
#: ``chmod`` process for both.  With a small file per poll that takes most of the time, so reports go without checksum
#: files.  The file system must not come from the session's cache, which ignores these options; other stores do too.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": True}


def _largest_first(df: DataFrame) -> list[Column]:
    """Order by the last number column (the count, mean or length), largest first, then by the rest."""
    numbers = [c for c, kind in df.dtypes if kind in ("bigint", "double") and c not in ("snapshot_id", "rank")]
    return [*[F.desc(c) for c in numbers[-1:]], *df.columns]


def write_report(report: dict[str, DataFrame], out_dir: str, parallel: int = 4) -> list[tuple[str, str, int, int]]:
    """Write every result below ``out_dir/<name>/`` as one headed CSV file per poll, largest values first (overwriting).

    Polls are dealt in ranges over as many tasks as the session shuffles with:
    creating the files takes longer than filling them, so a task's share is
    not judged by its bytes.  Up to ``parallel`` results are written as concurrent Spark
    jobs.  Returns name, folder and the numbers of rows and files, counted
    while they are written.
    """

    def write(item: tuple[str, DataFrame]) -> tuple[str, str, int, int]:
        name, df = item
        path = f"{out_dir.rstrip('/')}/{name}"
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        dealt = df.withColumn("poll", F.col("snapshot_id")).repartitionByRange(tasks, "poll")
        # Each poll's first row opens its file.
        place = F.row_number().over(Window.partitionBy("poll").orderBy(*_largest_first(df)))
        by_poll = dealt.withColumn("_place", place).sortWithinPartitions("poll", *_largest_first(df))
        written = Observation()
        counted = by_poll.observe(written, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_place") == 1).alias("files"))
        counted.drop("_place").write.mode("overwrite").options(**CSV_OPTIONS, **PLAIN_LOCAL_FILES).partitionBy("poll").csv(path)
        return name, path, written.get["rows"], written.get["files"]

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(write, report.items()))


def read_report_summary(spark: SparkSession, written: list[tuple[str, str, int, int]]) -> DataFrame:
    """One row per written report: name, folder, rows and CSV files."""
    return spark.createDataFrame(written, "report string, path string, rows bigint, files bigint")


def export_report_csv(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Clean the landed tables, write the ten analyses as CSV and summarise what was written."""
    flights = _shared_flights(cleaning.clean_flight_records(read_listing(spark, folder), read_fetches(spark, folder)))
    try:
        written = write_report(build_report(flights), out_dir)
    finally:
        flights.unpersist()
    return read_report_summary(spark, written)


def _shared_flights(flights: DataFrame) -> DataFrame:
    """The narrow flights projection the report reads, cached and materialised once.

    It is built before the concurrent writes start, so they all read the
    cache instead of each cleaning the replies again.
    """
    shared = S.with_route_distance(flights).persist(StorageLevel.MEMORY_AND_DISK)
    shared.count()
    return shared


def run_snapshot_report(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The whole run: landed polls and replies to flights, ten analyses and a poll summary, as CSV.

    Besides the ten analyses it writes ``snapshot_completeness``: per poll,
    flights reported, landed, fetched and validly fetched, so a reader can
    see how complete each poll's figures are.
    """
    listing, fetches = read_listing(spark, folder), read_fetches(spark, folder)
    flights = _shared_flights(cleaning.clean_flight_records(listing, fetches))
    try:
        report = build_report(flights)
        report["snapshot_completeness"] = snapshot_completeness(read_snapshots(spark, folder), listing, fetches)
        written = write_report(report, out_dir)
    finally:
        flights.unpersist()
    return read_report_summary(spark, written)


def preview_report(report: dict[str, DataFrame], rows: int = 20) -> None:
    """Print the first rows of every result to the console (opt-in; runs one job per result)."""
    for name, df in report.items():
        print(f"== {name}")
        df.show(rows, truncate=False)
