"""Route-network analyses: PageRank, connected groups and hop distance.

The network is built from the listing: a directed edge A -> B for every
ordered airport pair flown (codes known, A != B), weighted by distinct
flights.  Every algorithm iterates DataFrame joins and aggregations; a round
of iterations ends with ``checkpoint()`` (cutting lineage into the session's
checkpoint folder) and one scalar action for the stopping test.  Nothing but
that scalar reaches the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.operators.ranking import pick_per_group
from aerostat.session import require_checkpoint_dir


def route_edges(listing: DataFrame) -> DataFrame:
    """Directed airport edges ``src, dst, weight`` (distinct flights on the ordered pair)."""
    return (
        listing.where(
            (F.col("origin_airport_iata") != "N/A")
            & (F.col("destination_airport_iata") != "N/A")
            & (F.col("origin_airport_iata") != F.col("destination_airport_iata"))
        )
        .groupBy(F.col("origin_airport_iata").alias("src"), F.col("destination_airport_iata").alias("dst"))
        .agg(F.countDistinct("flight_id").alias("weight"))
    )


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def _then(first: DataFrame, second: DataFrame) -> DataFrame:
    """The links that lead over one of ``first`` and then one of ``second``, with their products summed."""
    on = second.select(F.col("src").alias("_via"), F.col("dst").alias("_to"), F.col("p").alias("_p"))
    return first.join(on, F.col("dst") == F.col("_via")).groupBy("src", F.col("_to").alias("dst")).agg(F.sum(F.col("p") * F.col("_p")).alias("p"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, doublings: int = 2, steps: int = 6) -> DataFrame:
    """Weighted PageRank of the nodes of ``edges`` (columns src, dst, weight), summing to 1.

    One step sets y(v) = (1 - d)/N + d * sum over u -> v of y(u) w(u,v)/W(u).
    What dead ends lose would be spread evenly, like the random jumps, so it
    only scales the result, and dividing by the sum at the end restores it.

    Most of the time goes into starting Spark jobs, not into a network of some
    thousand airports.  So the links are first joined with themselves: after
    two ``doublings`` each covers four flights, and one step does the work of
    four.  Every ``steps`` steps the ranks are checkpointed and compared with
    those of the checkpoint before, until the summed change is below ``tol``.
    """
    spark = edges.sparkSession
    require_checkpoint_dir(spark)
    edges = edges.checkpoint()
    nodes = _nodes(edges).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "airport_iata string, rank_score double")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    links = edges.join(out_w, "src").select("src", "dst", (damping * F.col("weight") / F.col("_w")).alias("p")).checkpoint()
    # What the random jumps of the steps taken at once add up to.
    jumps = nodes.select("node", F.lit((1.0 - damping) / n).alias("r"))

    def step(ranks: DataFrame) -> DataFrame:
        flow = ranks.join(links, F.col("node") == F.col("src")).select(F.col("dst").alias("node"), (F.col("r") * F.col("p")).alias("r"))
        return flow.union(jumps).groupBy("node").agg(F.sum("r").alias("r"))

    for _ in range(doublings):
        jumps = step(jumps).checkpoint()
        links = _then(links, links).checkpoint()
    ranks, change = jumps, 1.0
    while change >= tol:
        before = ranks
        for _ in range(steps):
            ranks = step(ranks)
        ranks = ranks.checkpoint()
        change = ranks.join(before.withColumnRenamed("r", "prev"), "node").agg(F.sum(F.abs(F.col("r") - F.col("prev")))).first()[0]
    total = ranks.agg(F.sum("r")).first()[0]
    return ranks.select(F.col("node").alias("airport_iata"), (F.col("r") / total).alias("rank_score"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected connected components: each node's smallest reachable node id.

    Min-label propagation: every node repeatedly takes the smallest label
    among itself and its neighbours, until no label changes.
    """
    require_checkpoint_dir(edges.sparkSession)
    und = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.distinct().checkpoint()
    labels = _nodes(edges).select("node", F.col("node").alias("label")).checkpoint()

    def step(lab: DataFrame) -> DataFrame:
        offered = und.join(lab.select(F.col("node").alias("src"), F.col("label").alias("_l")), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("_l").alias("_offer"))
        return lab.select("node", F.col("label").alias("prev")).join(offered, "node", "left").select(
            "node", "prev", F.least("prev", F.coalesce("_offer", "prev")).alias("label")
        )

    while True:
        # Two steps per checkpoint and stopping test.
        labels = step(step(labels.select("node", "label")).select("node", "label")).checkpoint()
        if labels.where(F.col("label") != F.col("prev")).limit(1).count() == 0:
            break
    labels = labels.select("node", "label")
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("airport_iata"), F.col("label").alias("component"), "component_size"
    )


def hop_distance(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Breadth-first hop counts along directed ``edges`` from the one-row ``source`` (column node).

    Each round extends the frontier by one edge and keeps nodes not reached
    before; it stops when the frontier is empty.
    """
    require_checkpoint_dir(edges.sparkSession)
    links = edges.select("src", "dst").distinct().checkpoint()
    reached = source.select("node", F.lit(0).alias("hops")).checkpoint()
    frontier = reached
    for hop in count(1):
        nxt = (
            frontier.select(F.col("node").alias("src"))
            .join(links, "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached.select("node"), "node", "left_anti")
            .select("node", F.lit(hop).alias("hops"))
            .checkpoint()
        )
        if nxt.limit(1).count() == 0:
            break
        # A flat union of checkpointed frontiers: its plan grows by one leaf per hop.
        reached = reached.unionByName(nxt)
        frontier = nxt
    return reached.select(F.col("node").alias("airport_iata"), F.col("hops").cast("int").alias("hops"))


def airport_pagerank(listing: DataFrame) -> DataFrame:
    """Importance of each airport in the week's route network, by weighted PageRank."""
    return pagerank(route_edges(listing))


def airport_route_components(listing: DataFrame) -> DataFrame:
    """Connected groups of airports linked by any flight, ignoring direction."""
    return connected_components(route_edges(listing))


def hub_hop_distance(listing: DataFrame) -> DataFrame:
    """Legs from the busiest origin airport (most distinct flights) to every reachable airport."""
    edges = route_edges(listing)
    flights_out = (
        listing.where(
            (F.col("origin_airport_iata") != "N/A")
            & (F.col("destination_airport_iata") != "N/A")
            & (F.col("origin_airport_iata") != F.col("destination_airport_iata"))
        )
        .groupBy(F.col("origin_airport_iata").alias("src"))
        .agg(F.countDistinct("flight_id").alias("_f"))
    )
    hub = pick_per_group(
        flights_out.withColumn("_all", F.lit(1)), ["_all"], [-F.col("_f"), F.col("src")], ["src"]
    ).select(F.col("src").alias("node"))
    return hop_distance(edges, hub)
