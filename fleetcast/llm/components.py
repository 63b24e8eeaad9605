"""Connected components of a link table, by alternating star contraction.

Every round replaces the links of each node by links to its least neighbour,
first for the larger neighbours, then for the smaller ones. The links converge
to one star per component in a logarithmic number of rounds. Minimums are
pre-aggregated and joined back, so a node with very many links is split like
any skewed join key instead of gathering in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.common import durable


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return (
        both.where("low > high").join(least, "high")
        .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of ``links`` that is not itself the
    least node of its component; ``component`` is that least node.

    Self-links and links with a null end are ignored; repeated links count
    once. Nodes without links do not appear: each is its own component.
    """
    stars = durable(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    state = None
    while True:
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == state:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = seen
        stars = durable(_small_star(_large_star(stars)))
