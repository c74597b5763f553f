"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremolo.llm.common import stored


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every end of ``links`` (columns a, b: longs); the smallest member names it.

    Each round, a node takes the smallest label among its own and its neighbours', then the label
    of that label, so chains shorten by half at least. Rounds end when no label changes. All tables
    stay distributed; each round is stored, so a lost executor costs one round at most.
    """
    both = stored(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "component_links"
    )
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        .select("node", F.least("node", "low").alias("component")), "component_labels",
    )
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("low"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.least("component", "low").alias("component"), F.col("component").alias("old")
        )
        owners = labels.select(F.col("node").alias("owner"), F.col("component").alias("next"))
        after = stored(
            lower.join(owners, F.col("component") == F.col("owner"), "left")
            .select("node", F.least("component", "next").alias("component"), "old"), "component_labels",
        )
        changed = after.where("component <> old").limit(1).count()
        labels = after.drop("old")
        if not changed:
            return labels
