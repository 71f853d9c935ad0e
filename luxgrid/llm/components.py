"""Connected components of a link table, computed by rounds of distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from luxgrid.llm.staging import staged

# Links of one node are spread over this many join keys, so a hub's links never meet in one task.
HUB_SALTS = 16


def _with_smallest(links: DataFrame) -> DataFrame:
    """``links`` (node, other) plus ``least``: the smallest of a node's others."""
    smallest = (links.groupBy("node").agg(F.min("other").alias("least"))
                .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(HUB_SALTS - 1)))))
    salted = links.withColumn("salt", F.pmod(F.xxhash64("other"), F.lit(HUB_SALTS)).cast("int"))
    return salted.join(smallest, ["node", "salt"]).drop("salt")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    stars = _with_smallest(both).where("other > node")
    return stars.select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    stars = _with_smallest(links)
    moved = stars.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.union(stars.select("node", F.col("least").alias("other"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two long columns): root is the
    smallest node that can be reached.

    Large-star and small-star rounds alternate until the links stop changing,
    which takes a number of rounds that grows with the logarithm of the size.
    Only a count and a checksum reach the driver.  Links with a null end and
    links of a node to itself are ignored; a table without links gives no rows."""
    first, second = links.columns
    ordered = (links.where(F.col(first) != F.col(second))
               .select(F.greatest(first, second).alias("node"), F.least(first, second).alias("other")).distinct())
    before = None
    while True:
        ordered = staged(_small_star(_large_star(ordered)), "links")
        now = ordered.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = ordered.select("other").distinct().select(F.col("other").alias("node"), F.col("other").alias("root"))
    return ordered.select("node", F.col("other").alias("root")).union(roots)
