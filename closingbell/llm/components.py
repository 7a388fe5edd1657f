"""Connected components of a link table, by iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two columns ``a`` and ``b`` of one sortable type; direction, repeats and
    self-links do not matter.  Returns ``node`` and ``component`` for the nodes that are not
    the smallest of their component; an empty link table gives an empty result.

    Large-star and small-star steps alternate: each step links a node's neighbours to the
    smallest of them, so long chains shorten quickly while the number of links never grows.
    Only per-node minima are grouped, which Spark pre-aggregates, so a node with very many
    links is no hot spot.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(links.select(larger, smaller).where("a <> b").distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        links = stored(links, "links")
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
        )).alias("link")).select("link.*")
        links = stored(moved.where("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
