"""Removal of boilerplate lines that many sites share.

Navigation, notices and slogans repeat on pages of many sites.  A HyperLogLog
sketch per line estimates on how many distinct sites it stands; the sketches
merge in the aggregation, so a line on a third of all pages costs no more than
a rare one.  Lines whose estimate is too close to the threshold to tell get an
exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostat.session import require_checkpoint_dir

#: Relative error of the small sketches, and how many of these errors around the threshold are counted exactly.
SKETCH_ERROR = 0.15
CLOSE_ERRORS = 4
#: Tasks that share the rows of one line; a single line can stand in a third of all texts.
SALTS = 32


def _line_keys(text: Column) -> Column:
    """One key for each line; lines that differ only in white space or in the case of letters are equal.

    A blank line has a null key.  The text is normalised as a whole, which is much faster than line by line.
    """
    lines = F.split(F.lower(F.regexp_replace(text, r"[\t\x0B\f\r ]+", " ")), "\n")
    return F.transform(lines, lambda x: F.when(F.trim(x) != "", F.xxhash64(F.trim(x))))


def _only(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``rows`` whose ``line`` is among ``lines``; those of one line are dealt over several tasks by ``_row``."""
    dealt = lines.select("line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return rows.withColumn("salt", F.pmod(F.hash("_row"), F.lit(SALTS))).join(dealt, ["line", "salt"], "left_semi").drop("salt")


def shared_lines(keyed: DataFrame, min_sites: int) -> DataFrame:
    """The line keys (column ``line``) that stand on at least ``min_sites`` distinct sites; a null site is none.

    ``keyed`` has the columns ``_row``, ``site`` and ``lines``, the keys of a text's lines.
    """
    lines = keyed.where("site IS NOT NULL").select("_row", "site", F.explode(F.array_distinct("lines")).alias("line")).where("line IS NOT NULL")
    slack = CLOSE_ERRORS * SKETCH_ERROR
    spread = lines.groupBy("line").agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"))
    # Both the sure and the close lines come from here, so the lines are sketched once.
    spread = spread.where(F.col("sites") >= min_sites * (1 - slack)).checkpoint()
    sure = spread.where(F.col("sites") > min_sites * (1 + slack)).select("line")
    close = spread.where(F.col("sites") <= min_sites * (1 + slack)).select("line")
    counted = (
        _only(lines, close)
        .groupBy("line")
        .agg(F.countDistinct("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
        .select("line")
    )
    return sure.union(counted)


def remove_shared_lines(documents: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """``documents`` with cleaned ``text`` and a new last column ``n_lines_removed``.

    Lines on at least ``min_sites`` distinct sites go, with their line break.
    A document without any other line stays whole: it is a copy of a widely
    spread text, not a text with boilerplate, and choosing among copies is the
    work of document de-duplication.

    A null or blank text has no lines to remove; a row without a site doesn't
    add to a line's spread but is cleaned; repeated rows are cleaned alike.
    An existing column ``n_lines_removed`` is replaced.  An empty table stays
    empty.
    """
    require_checkpoint_dir(documents.sparkSession)
    # The text itself identifies a row here, as equal texts lose equal lines.
    row_key = F.xxhash64(*[c for c in ("doc_id", "text") if c in documents.columns])
    site_key = F.when(F.col(site).isNotNull(), F.xxhash64(site))
    # Every later step reads these keys, so the texts are normalised once.
    keyed = documents.select(row_key.alias("_row"), site_key.alias("site"), _line_keys(F.col("text")).alias("lines")).checkpoint()
    found = (
        _only(keyed.select("_row", F.posexplode("lines").alias("at", "line")), shared_lines(keyed, min_sites))
        .groupBy("_row")
        .agg(F.collect_set("at").alias("_shared"))
    )
    joined = documents.drop("n_lines_removed").withColumn("_row", row_key).join(found, "_row", "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x, at: ~F.array_contains("_shared", at))
    joined = joined.withColumn("_kept", F.when(F.col("_shared").isNotNull(), kept))
    cleaned = F.array_join("_kept", "\n")
    changed = F.col("_kept").isNotNull() & cleaned.rlike(r"[^\t\n\x0B\f\r ]")
    columns = [c for c in documents.columns if c != "n_lines_removed"]
    return joined.select(
        *[F.when(changed, cleaned).otherwise(F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`") for c in columns],
        F.when(changed, F.size(lines) - F.size("_kept")).otherwise(0).alias("n_lines_removed"),
    )
