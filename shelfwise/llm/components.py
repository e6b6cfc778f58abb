"""Connected components of a link table, by alternating star contractions.

Every step is a join and an aggregation over the links, so neither links nor
components pass through the driver or meet in one task.  Each round is written
to the shared checkpoint folder: lineage stays short and a lost executor costs
only its running tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest among them and itself."""
    lowest = links.groupBy("u").agg(F.min("v").alias("m")) \
        .select("u", F.least("u", "m").alias("m"))
    joined = links.join(lowest, "u")
    if larger_only:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return (joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(lowest.select("u", F.col("m").alias("v")))
            .where("u <> v").distinct())


def _signature(links: DataFrame):
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` that is not its own root.

    ``links`` holds two long columns; direction, repeats and self-links don't
    matter.  The root is the smallest node of the component.  An empty table
    gives an empty result; rows with a null end are ignored.
    """
    a, b = links.columns
    now = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                 .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
                 .distinct(), "links")
    seen = _signature(now)
    while seen[0]:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        now = stored(_star(_star(both, True), False), "links")
        before, seen = seen, _signature(now)
        if seen == before:
            break
    return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
