"""Connected components of a link table, as iterated joins and aggregates.

Each vertex starts labelled with the smallest vertex among itself and its
neighbours.  Every round takes the smallest label among a vertex's
neighbours and then jumps one step through the label chain (a vertex adopts
its label's label), which halves chain lengths, so the number of rounds
grows with the logarithm of the component diameter.  Rounds stop when no
label changes.  Each round's labels are checkpointed to the session's
checkpoint folder, so lineage stays short and a lost executor recomputes
one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolake.session import checkpoint_root


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         max_rounds: int = 100) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``edges`` has columns ``src, dst`` (undirected); ``vertices`` (column
    ``v``) adds isolated vertices.  Returns ``v, component``.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))) \
        .distinct().checkpoint()
    nodes = both.select(F.col("src").alias("v"))
    if vertices is not None:
        nodes = nodes.unionByName(vertices.select("v").where(F.col("v").isNotNull()))
    nodes = nodes.distinct()
    labels = nodes.join(both.groupBy("src").agg(F.min("dst").alias("n")),
                        nodes.v == F.col("src"), "left") \
        .select("v", F.least("v", F.coalesce("n", "v")).alias("label")).checkpoint()
    for _ in range(max_rounds):
        spread = both.join(labels.withColumnRenamed("v", "dst"), "dst") \
            .groupBy("src").agg(F.min("label").alias("n"))
        stepped = labels.join(spread, labels.v == spread.src, "left") \
            .select("v", F.least("label", F.coalesce("n", "label")).alias("label"))
        parent = stepped.select(F.col("v").alias("p"), F.col("label").alias("pl"))
        jumped = stepped.join(parent, stepped.label == parent.p, "left") \
            .select("v", F.least("label", F.coalesce("pl", "label")).alias("label")) \
            .checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "v") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"connected_components: no fixed point after {max_rounds} rounds")
