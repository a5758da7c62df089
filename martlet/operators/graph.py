"""Connected components over a bipartite node-group graph.

Records (nodes) are linked through shared groups: two records that share a
group are in the same component, transitively. Each round sends the smallest
label of a group's members to every member (min-label propagation through
the group, two aggregations that combine map-side, so even a group holding a
third of all records is never gathered into one task), then lets every label
jump to the label of its own label, which shortens long chains. Labels only
decrease and stay inside their component, so the rounds stop at the unique
fixed point: every node labelled with the smallest node id of its component,
however many rounds it takes.

Every round's labels are checkpointed to the session's checkpoint folder,
which cuts the lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ensure_checkpoint_dir(df: DataFrame) -> None:
    """Use the session's ``spark.checkpoint.dir`` for reliable checkpoints."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; it must name shared storage")
        sc.setCheckpointDir(configured)


def connected_components(
    nodes: DataFrame,
    memberships: DataFrame,
    node: str = "node",
    group: str = "group",
) -> DataFrame:
    """(node, component) where component is the smallest node id linked to it.

    ``nodes`` has one row per node; ``memberships`` has (node, group) rows.
    """
    ensure_checkpoint_dir(nodes)
    links = memberships.select(F.col(node).alias("node"), F.col(group).alias("group")).distinct()
    shared = links.groupBy("group").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("group")
    links = links.join(shared, "group", "left_semi").checkpoint()
    labels = nodes.select(F.col(node).alias("node"), F.col(node).alias("label")).checkpoint()

    while True:
        group_min = links.join(labels, "node").groupBy("group").agg(F.min("label").alias("_glabel"))
        proposed = links.join(group_min, "group").groupBy("node").agg(F.min("_glabel").alias("_cand"))
        stepped = labels.join(proposed, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_cand"), F.col("label"))).alias("label")
        )
        parents = stepped.select(F.col("node").alias("label"), F.col("label").alias("_parent_label"))
        jumped = stepped.join(parents, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_parent_label"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select(F.col("node").alias(node), F.col("label").alias("component"))
