"""Mixing sources to target weights over the course of a training run.

Each source has a weight that changes over training time.  Its share of the
run is the integral of that weight; the running integral, inverted, tells at
which training position each of its words is due.  Documents are repeated or
left out until every source meets its target, and are laid out in the order of
their positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows whose running sums one task computes together.
BLOCK_ROWS = 50_000


def count_words(text: Column) -> Column:
    """Runs of characters outside space and \\t..\\r; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def ranked_schedule(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), tilt: float = 0.5) -> DataFrame:
    """``sources`` (column ``source``) with the columns ``start`` and ``end``: its weight when training begins and ends.

    Sources in code point order, null last, take ``weights`` in turn as their
    mean weight.  The heaviest fall by ``tilt`` of it around the mean and the
    others rise by it, so the run opens broad and closes on the smaller sources.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    mean = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    ranked = sources.select("source", mean.alias("mean"))
    slope = F.when(F.col("mean") == max(weights), -tilt).otherwise(tilt)
    return ranked.select("source", (F.col("mean") * (1 - slope)).alias("start"), (F.col("mean") * (1 + slope)).alias("end"))


def source_targets(sizes: DataFrame, schedule: DataFrame, total_share: float, most_epochs: float) -> DataFrame:
    """Rows ``source, source_size, target, start, end`` for ``sizes`` (``source, source_size``).

    The targets add up to ``total_share`` of all sizes and follow the mean
    weights; none exceeds ``most_epochs`` times its source's size, and what
    such a source can't take is shared among the others by weight.
    """
    mean = (F.col("start") + F.col("end")) / 2
    schedule = schedule.withColumnRenamed("source", "scheduled")
    table = sizes.join(schedule, F.col("source").eqNullSafe(F.col("scheduled"))).select(
        "source", "source_size", "start", "end", mean.alias("w"), (F.col("source_size") * most_epochs).alias("cap")
    )
    # Sources reach their caps in the order of cap / weight.  After the first k of them, the rest share
    # what is left at one level per weight.  That level peaks where the next source stays below its cap.
    order = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    table = table.select(
        "*",
        (total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))).alias("left"),
        (F.sum("w").over(everything) - F.coalesce(F.sum("w").over(before), F.lit(0.0))).alias("w_left"),
    )
    level = F.col("left") / F.col("w_left")
    table = table.withColumn("level", F.max(F.when(level * F.col("w") <= F.col("cap"), level)).over(everything))
    target = F.when(F.col("level").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("level") * F.col("w")))
    return table.select("source", "source_size", target.alias("target"), "start", "end")


def training_position(share: Column, start: Column, end: Column) -> Column:
    """When (0 to 1) a source whose weight runs evenly from ``start`` to ``end`` has given ``share`` of its words.

    The words given by time t are start * t + (end - start) * t^2 / 2; this is the inverse, in a form
    that also holds for an even weight.
    """
    half = (start + end) / 2
    return 2 * share * half / (start + F.sqrt(F.greatest(start * start + 2 * (end - start) * share * half, F.lit(0.0))))


def mixing_plan(
    documents: DataFrame, schedule: DataFrame | None = None, total_share: float = 1.5, most_epochs: float = 2.0
) -> DataFrame:
    """One row for each row of ``documents``: ``doc_id, source, size, source_size, target, taken, positions``.

    ``size`` counts the text's words and ``taken`` how many of them the mix
    takes, repeats counted: each source gives whole rounds over all its
    documents, and one more over the first of them in a fixed pseudo-random
    order.  The document at which the target is reached gives a part of its
    words, so a source's ``taken`` adds up to its target but for rounding.
    ``positions`` (each 0 to 1) tells when its copies are due in training.
    The rows are range-sorted by the first of them, those not taken last.

    ``schedule`` has the columns ``source, start, end``, each source once, with
    positive weights; by default :func:`ranked_schedule`.  Null is a source
    like any other.  Texts without words have size 0 and are not taken.  Rows
    equal in ``doc_id`` and size are interchangeable.  An empty table gives an
    empty result.
    """
    sized = documents.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.xxhash64("doc_id").alias("dice")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    schedule = ranked_schedule(sizes.select("source")) if schedule is None else schedule
    targets = source_targets(sizes, schedule, total_share, most_epochs)

    # Running sums in the order of the dice: sums of blocks first, then within each block.
    blocks = sized.count() // BLOCK_ROWS + 1
    sized = sized.withColumn("block", F.floor((F.col("dice") / 2.0**64 + 0.5) * blocks))
    own = ["source", "block"]
    by_block = sized.groupBy(*own).agg(F.sum("size").alias("block_size"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    by_block = by_block.select(
        F.col("source").alias("of"), F.col("block").alias("in"), F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("base")
    )
    within = Window.partitionBy(*own).orderBy("dice", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sized.withColumn("upto", F.sum("size").over(within))
    placed = placed.join(by_block, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in"))).join(
        targets.withColumnsRenamed({"source": "target_of"}), F.col("source").eqNullSafe(F.col("target_of"))
    )
    begin = F.col("base") + F.col("upto") - F.col("size")
    rounds = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round(F.col("target") - rounds * F.col("source_size"))
    extra = F.greatest(F.least(rest - begin, F.col("size")), F.lit(0)).cast("long")
    taken = rounds * F.col("size") + extra

    copies = F.when(taken > 0, rounds + F.when(extra > 0, 1).otherwise(0)).otherwise(0)

    def due(copy: Column) -> Column:
        given = begin + (copy - 1) * F.col("source_size")
        return training_position(F.least(given / F.col("target"), F.lit(1.0)), F.col("start"), F.col("end"))

    positions = F.when(copies > 0, F.transform(F.sequence(F.lit(1).cast("long"), copies.cast("long")), due)).otherwise(F.array())
    plan = placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), positions.alias("positions"))
    return plan.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def mix_sources(documents: DataFrame, schedule: DataFrame | None = None, total_share: float = 1.5, most_epochs: float = 2.0) -> DataFrame:
    """The training set: ``documents`` repeated or left out by :func:`mixing_plan`, in the order of their positions.

    Has the columns of ``documents``.  Documents aren't cut: the one at which
    a source reaches its target is given whole.  Rows that share a ``doc_id``
    go together, as often as the plan takes one of them.
    """
    plan = mixing_plan(documents, schedule, total_share, most_epochs).dropDuplicates(["doc_id"])
    copies = plan.select(F.col("doc_id").alias("_id"), F.explode("positions").alias("_at"))
    return (
        documents.join(copies, documents.doc_id.eqNullSafe(F.col("_id")))
        .drop("_id")
        .repartitionByRange("_at")
        .sortWithinPartitions("_at")
        .drop("_at")
    )
