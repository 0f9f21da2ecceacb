"""Connected components of a graph given as a table of links.

Each pass rewires the links towards the smallest node of their neighbourhood:
first every node hands its larger neighbours to its smallest one, then its
smaller ones.  The distance to the smallest node of a component about halves
per pass, so long chains need few passes, and the loop ends only when a pass
changes nothing.  Each pass is written to the shared folder, which cuts the
plan's lineage and lets a lost executor recompute one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.sources.workspace import written


def _fingerprint(links: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())


def _rewired(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = both.groupBy("node").agg(F.min("low").alias("lowest"))
    larger = (both.join(lowest, "node").filter(F.col("low") > F.col("node"))
              .select(F.col("low").alias("node"), F.least("node", "lowest").alias("low"))
              .distinct())
    lowest = larger.groupBy("node").agg(F.min("low").alias("lowest"))
    smaller = (larger.join(lowest, "node").filter(F.col("low") != F.col("lowest"))
               .select(F.col("low").alias("node"), F.col("lowest").alias("low")))
    return smaller.unionByName(lowest.withColumnRenamed("lowest", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of each node that the links (first two columns, of one type) join to another.

    Returns ``node`` and ``component``, the smallest node that it can reach.
    Links with a null end and links of a node to itself join nothing.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    links = written(links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                    .distinct(), "components")
    before = _fingerprint(links)
    while before[0]:
        links = written(_rewired(links), "components")
        now = _fingerprint(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.withColumnRenamed("low", "component").unionByName(roots)
