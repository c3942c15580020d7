"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.llm.storage import stored


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum of them."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges``, whose two columns hold comparable ids.

    ``component`` is the smallest node id that can be reached.  Alternates the
    large-star and small-star steps: each links a node's neighbours to the
    smallest of them, until every component is one star.  Edges never grow in
    number and each step is two grouped minima and joins, so no component meets
    in one task.  Edges with a null end and loops are ignored.
    """
    first, second = edges.columns
    now = edges.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
    now = stored(now.where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("u") != F.col("v"))).distinct(), "edges")
    before, after = None, _fingerprint(now)
    while after != before and after[0]:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.distinct(), "large-star")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "small-star")
        before, after = after, _fingerprint(now)
    roots = now.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
