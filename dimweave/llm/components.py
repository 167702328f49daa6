"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, label``: the smallest node that ``links`` (``a, b``) lead to.

    Each turn gives a node the smallest label among its neighbours', then that
    node's own label, so labels travel twice as far each time. Turns end when
    no label changes. Every turn is written, so a lost executor repeats little.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("via")
        )
        target = labels.select(F.col("node").alias("via"), F.col("label").alias("beyond"))
        turned = materialize(
            lower.join(target, "via", "left").select("node", "old", F.least("via", "beyond").alias("label")), "labels"
        )
        labels = turned.select("node", "label")
        if turned.where("label < old").isEmpty():
            return labels
