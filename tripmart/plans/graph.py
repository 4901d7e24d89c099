"""Graph jobs over the zone flow graph: PageRank and connected components.

The graph is first aggregated from the facts (one edge per zone pair, so its
size is bounded by zones squared however many trips there are).  Both
algorithms then iterate as DataFrame joins and aggregates; every step is
checkpointed to the session's checkpoint folder, so the plan stays one step
long and a lost executor recomputes at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.operators.facts import valid_facts
from tripmart.session import checkpoint_root
from tripmart.sources.tables import TripTables

DAMPING = 0.85
TOLERANCE = 1e-10
# Node id standing for all dangling mass (zone ids are non-negative ints).
SPREAD_NODE = -1


def flow_nodes(facts: DataFrame) -> DataFrame:
    """Distinct non-NULL zone ids seen as pickup or dropoff of a fact."""
    ends = F.explode(F.array(F.col("pickup_location_id"), F.col("dropoff_location_id")))
    return facts.select(ends.alias("id")).where(F.col("id").isNotNull()).distinct()


def flow_edges(facts: DataFrame) -> DataFrame:
    """Directed edges weighted by trips: ``(src, dst, w)``; self-loops kept."""
    return (facts.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
            .groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("w")))


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, tol: float = TOLERANCE,
             steps_per_checkpoint: int = 10) -> DataFrame:
    """PageRank with dangling mass spread evenly; iterates until no score moves more than ``tol``.

    Dangling nodes (no outgoing trips) send their rank to one spread node,
    which passes ``1/N`` of what it holds to every node on the next step; the
    fixed point is the usual PageRank with dangling mass spread evenly, and
    no pairs of nodes are ever formed.  Every node also keeps a zero-weight
    edge to itself that carries its previous score through the same
    aggregate, so each step reads the score table once: steps chain in one
    plan between checkpoints, and convergence is read off the checkpointed
    table (the last step's move).
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("r"))
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    real = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"),
                                         F.lit(0.0).alias("keep"))
    dangling = nodes.join(out.select(F.col("src").alias("id")), "id", "left_anti")
    to_spread = dangling.select(F.col("id").alias("src"), F.lit(SPREAD_NODE).alias("dst"), F.lit(1.0).alias("p"),
                                F.lit(0.0).alias("keep"))
    from_spread = nodes.select(F.lit(SPREAD_NODE).alias("src"), F.col("id").alias("dst"), F.lit(1.0 / n).alias("p"),
                               F.lit(0.0).alias("keep"))
    ids = nodes.select("id").unionByName(nodes.sparkSession.range(1).select(F.lit(SPREAD_NODE).cast(nodes.schema["id"].dataType).alias("id")))
    memory = ids.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("p"), F.lit(1.0).alias("keep"))
    links = _cut(real.unionByName(to_spread).unionByName(from_spread).unionByName(memory))
    start = dangling.count() / n
    ranks = _cut(ids.select("id", F.when(F.col("id") == SPREAD_NODE, F.lit(start)).otherwise(F.lit(1.0 / n)).alias("r"),
                            F.lit(None).cast("double").alias("prev")))
    base = (1.0 - damping) / n
    moved = None
    while moved is None or moved > tol:
        for _ in range(steps_per_checkpoint):
            sums = (links.join(ranks.select(F.col("id").alias("src"), "r"), "src")
                    .groupBy(F.col("dst").alias("id"))
                    .agg(F.sum(F.col("r") * F.col("p")).alias("s"), F.sum(F.col("r") * F.col("keep")).alias("prev")))
            ranks = sums.select("id", F.when(F.col("id") == SPREAD_NODE, F.col("s"))
                                .otherwise(F.lit(base) + F.lit(damping) * F.col("s")).alias("r"), "prev")
        ranks = _cut(ranks)
        moved = ranks.where(F.col("id") != SPREAD_NODE).agg(F.max(F.abs(F.col("r") - F.col("prev")))).first()[0]
    return ranks.where(F.col("id") != SPREAD_NODE).select("id", "r")


def zone_flow_rank(facts: DataFrame) -> DataFrame:
    """Zones scored by trip-weighted PageRank, with their rank (1 = highest)."""
    ranks = pagerank(_cut(flow_nodes(facts)), _cut(flow_edges(facts)))
    w = Window.partitionBy().orderBy(F.col("r").desc())
    return ranks.select(F.col("id").cast("int").alias("location_id"), F.col("r").alias("score"),
                        F.rank().over(w).cast("int").alias("score_rank"))


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Each node's links re-pointed to the smallest id among the node and its neighbours.

    ``links`` are ``(src, dst)`` rows; every row's ``dst`` moves to the minimum
    of its ``src`` group.  The minimum is aggregated first and joined back, so
    a node with very many links is never gathered into one group.
    """
    lowest = links.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
    return links.join(lowest, "src")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id reachable through undirected edges.

    Alternates two contractions until no link changes: first every larger
    neighbour of a node is linked to the node's smallest neighbour, then every
    smaller one is.  The links end as one star per component, after a number
    of steps that grows with the logarithm of the longest chain.  NULL ends,
    self-loops and repeated edges are ignored; a node without edges is its own
    component.
    """
    links = _cut(edges.where(F.col("src") != F.col("dst"))
                 .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        outward = (_toward_minimum(both).where(F.col("dst") > F.col("src"))
                   .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())
        inward = _toward_minimum(outward)
        links = _cut(inward.select("src", F.col("low").alias("dst"))
                     .unionByName(inward.select(F.col("dst").alias("src"), F.col("low").alias("dst")))
                     .where(F.col("src") != F.col("dst")).distinct())
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return nodes.join(links.select(F.col("src").alias("id"), "dst"), "id", "left").select(
        "id", F.coalesce("dst", "id").alias("component"))


def zone_connected_components(facts: DataFrame) -> DataFrame:
    """Zones grouped into sets connected by trips in either direction."""
    comps = connected_components(_cut(flow_nodes(facts)), _cut(flow_edges(facts)))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("id").cast("int").alias("location_id"), F.col("component").cast("int").alias("component_id"),
        F.col("component_size").cast("bigint").alias("component_size"))


def run_zone_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    return zone_flow_rank(valid_facts(TripTables(spark, root).bronze()))


def run_zone_connected_components(spark: SparkSession, root: str) -> DataFrame:
    return zone_connected_components(valid_facts(TripTables(spark, root).bronze()))
