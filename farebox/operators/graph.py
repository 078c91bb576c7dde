"""Zone network analytics: PageRank and connected groups of zones.

The trip network is first collapsed to weighted edges (one row per zone
pair, counted with partial aggregation), so iterations work on the pair
table, never on trips.  Each iteration is a join of the current scores with
the edges and a group-by on the target zone.  Lineage is cut every few
iterations with ``checkpoint()`` into the session's checkpoint folder, and
the only values brought to the driver are scalars that decide convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.components import connected_components
from farebox.sources.scratch import Scratch, ensure_checkpoint_dir


def zone_edges(clean: DataFrame) -> DataFrame:
    """(src, dst, w): trips from pickup zone to dropoff zone, both known."""
    return (clean.where(F.col("pickup_location_id").isNotNull()
                        & F.col("dropoff_location_id").isNotNull())
            .groupBy(F.col("pickup_location_id").alias("src"),
                     F.col("dropoff_location_id").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")))


def zone_nodes(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("zone_id"))
            .union(edges.select(F.col("dst").alias("zone_id"))).distinct())


def pagerank(edges: DataFrame, damping: float = 0.85, rtol: float = 1e-6,
             max_iter: int = 300, check_every: int = 10) -> DataFrame:
    """Stationary PageRank scores (summing to 1) of a weighted directed graph.

    Dangling nodes (no out-edges) spread their score evenly over all nodes,
    like the teleport step.  In that case the PageRank vector is the
    solution of ``x = damping * P^T x + 1/N`` scaled to sum 1, so the
    iteration needs no global sum of dangling mass: each step is one join of
    the scores with the normalised edges and one group-by on the target, and
    a single normalisation runs at the end.  Every ``check_every`` steps the
    scores are checkpointed and iteration stops once no score moved by more
    than ``rtol`` of its value since the previous checkpoint.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = (edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
            .checkpoint())
    nodes = zone_nodes(edges).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "zone_id int, score double")
    teleport = 1.0 / n
    # Start at the fixed point's scale when no node is dangling (sum 1/(1-d)).
    x = nodes.select("zone_id", F.lit(teleport / (1.0 - damping)).alias("x")).checkpoint()
    previous = x
    for i in range(1, max_iter + 1):
        into = (x.join(norm, x.zone_id == norm.src)
                .groupBy(F.col("dst").alias("zone_id"))
                .agg(F.sum(F.col("x") * F.col("p")).alias("c")))
        x = nodes.join(into, "zone_id", "left").select(
            "zone_id", (F.lit(teleport) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("x"))
        if i % check_every == 0 or i == max_iter:
            x = x.checkpoint()
            delta = (x.join(previous.withColumnRenamed("x", "_old"), "zone_id")
                     .agg(F.max(F.abs(F.col("x") - F.col("_old")) / F.col("x"))).collect()[0][0])
            previous = x
            if delta <= rtol:
                break
    else:
        raise RuntimeError(f"PageRank did not settle within {max_iter} steps")
    total = F.sum("x").over(Window.partitionBy())
    return x.select(F.col("zone_id").cast("int"), (F.col("x") / total).alias("score"))


def rank_scores(scores: DataFrame) -> DataFrame:
    """Add rank 1.. by score descending, ties by ascending zone id.

    One row per zone of the network, so the global ordering window runs over
    a table bounded by the number of zones.
    """
    w = Window.orderBy(F.col("score").desc(), F.col("zone_id").asc())
    return scores.select("zone_id", "score", F.row_number().over(w).cast("int").alias("rank"))


def connected_groups(edges: DataFrame) -> DataFrame:
    """Undirected connected components; group_id is the smallest member id."""
    found = connected_components(edges.select("src", "dst"),
                                 Scratch(edges.sparkSession, "zone-groups"))
    return found.select(F.col("node").cast("int").alias("zone_id"),
                        F.col("component").cast("int").alias("group_id"))
