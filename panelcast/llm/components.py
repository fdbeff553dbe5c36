"""Connected components of an edge table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import write_table


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of `edges`, component being the
    smallest node it can reach.

    Each pass gives a node the smallest label among its neighbours and then
    follows that label's own label, so chains shorten by more than half per
    pass.  Minima combine before the shuffle, which keeps a node with very many
    edges harmless.  Every pass is written to the shared checkpoint folder.
    """
    both = edges.select(F.col(a).alias("node"), F.col(b).alias("next")).unionByName(
        edges.select(F.col(b).alias("node"), F.col(a).alias("next"))
    )
    both = write_table(both.where("node is not null and next is not null and node <> next"), "component-edges")
    labels = write_table(
        both.groupBy("node").agg(F.min("next").alias("low")).select("node", F.least("node", "low").alias("component")),
        "component-labels",
    )
    while True:
        of_next = labels.select(F.col("node").alias("next"), F.col("component").alias("offer"))
        lower = both.join(of_next, "next").groupBy("node").agg(F.min("offer").alias("offer"))
        stepped = labels.join(lower, "node", "left").select(
            "node", F.col("component").alias("before"), F.least("component", "offer").alias("reach")
        )
        jump = labels.select(F.col("node").alias("reach"), F.col("component").alias("beyond"))
        after = write_table(
            stepped.join(jump, "reach", "left").select(
                "node", "before", F.least("reach", F.coalesce("beyond", "reach")).alias("component")
            ),
            "component-labels",
        )
        changed = after.where("component <> before").limit(1).count()
        labels = after.select("node", "component")
        if not changed:
            return labels
