"""Connected components of a link table, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picsift.llm.staging import staged


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest among them.

    Large stars move the larger neighbours, small stars the node itself and
    its smaller neighbours; alternating them shortens long chains to stars
    in a logarithmic number of steps.
    """
    from_large = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = from_large if small else from_large.union(links.select("b", "a"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    moved = both.join(least, "node")
    if small:
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b")).union(
            least.select("node", "least")
        )
    else:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node reaches.

    ``links`` has two columns of the same type; their order, repeated links
    and links of a node with itself don't matter. Nodes without links to
    others, and links with a null, have no row.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = staged(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(a.isNotNull() & b.isNotNull() & (a != b))
        .distinct(),
        "links",
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        links = staged(_star(_star(links, small=False), small=True), "links")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
