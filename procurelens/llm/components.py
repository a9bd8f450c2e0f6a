"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is linked to over any number of links.

    ``links`` has columns ``a`` and ``b``.  Every round takes the least root among
    a node's neighbours and then the root of that root, so paths shrink
    quickly; minima are aggregated before the shuffle, so a node with very many
    links is no heavier than others.
    """
    links = links.select("a", "b").where("a <> b")
    links = stored(links.union(links.select("b", "a")).distinct(), "links")
    roots = stored(links.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.col("node"), F.min("b")).alias("root")), "roots")
    while True:
        seen = (links.join(roots, links.b == roots.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("seen")))
        nearer = roots.join(seen, "node").select("node", F.col("root").alias("old"),
                                                 F.least("root", "seen").alias("near"))
        further = roots.select(F.col("node").alias("near"), F.col("root").alias("far"))
        moved = stored(nearer.join(further, "near").select(
            "node", F.least("near", "far").alias("root"),
            (F.least("near", "far") < F.col("old")).alias("moved")), "roots")
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots
