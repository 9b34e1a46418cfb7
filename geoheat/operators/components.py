"""Connected components of a graph given as DataFrames, by min-label propagation.

Each vertex starts with its own id as label. Every round takes, per vertex,
the smallest label among itself and its neighbours, then jumps each label to
its own label's label (pointer jumping), which shortens long chains quickly.
Rounds repeat until no label changes; the final label of a vertex is the
smallest id of its component. Each round's labels are checkpointed to the
session's reliable checkpoint folder, so the lineage stays short and a lost
executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.session import ensure_checkpoint_dir

def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(id, component) for every vertex: component = the smallest id of its group.

    `vertices` has column id; `edges` has src and dst (either direction is
    enough). Ids may be any orderable type. Labels only ever decrease, so the
    rounds always end; by default they run until no label changes. A caller
    may set `max_rounds` as a budget: reaching it without convergence raises
    an error rather than returning unfinished labels.
    """
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = vertices.select("id", F.col("id").alias("label")).distinct().checkpoint()
    rounds = 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"connected components did not converge within {max_rounds} rounds")
        rounds += 1
        offers = both.join(labels.withColumnRenamed("id", "dst"), "dst").select(F.col("src").alias("id"), "label")
        best = labels.unionByName(offers).groupBy("id").agg(F.min("label").alias("label"))
        hop = best.alias("a").join(best.alias("b"), F.col("a.label") == F.col("b.id"), "left")
        jumped = hop.select(F.col("a.id").alias("id"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")
