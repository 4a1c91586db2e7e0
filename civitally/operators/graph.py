"""Connected components of an edge list.

Minimum-label propagation with pointer jumping: each round a vertex takes the
smallest component offered by itself and its neighbours, and then the
component of that component (``c <- c[c]``), which halves chain lengths, so
the number of rounds grows with the logarithm of the diameter.  Each round's
result is checkpointed to the session's checkpoint folder: lineage stays
short, and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.session import checkpoint_root


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(id)``, ``edges(src, dst)`` (undirected) -> ``(id, component)``; component = smallest id."""
    checkpoint_root(vertices.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    ids = vertices.select("id").unionByName(both.select(F.col("src").alias("id"))).distinct()
    comp = ids.select("id", F.col("id").alias("component")).checkpoint()
    while True:
        offers = both.join(comp, both["src"] == comp["id"]).groupBy(F.col("dst").alias("id")).agg(
            F.min("component").alias("_offer"))
        step = comp.join(offers, "id", "left").select(
            "id", F.least("component", F.coalesce("_offer", "component")).alias("component"),
            F.coalesce(F.col("_offer") < F.col("component"), F.lit(False)).alias("_moved"))
        target = step.select(F.col("id").alias("_t"), F.col("component").alias("_tc"))
        jumped = step.join(target, step["component"] == target["_t"], "left").select(
            "id", F.least("component", F.coalesce("_tc", "component")).alias("component"),
            (F.col("_moved") | F.coalesce(F.col("_tc") < F.col("component"), F.lit(False))).alias("_moved"))
        jumped = jumped.checkpoint()
        comp = jumped.select("id", "component")
        if jumped.where("_moved").limit(1).count() == 0:
            return comp
