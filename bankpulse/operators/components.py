"""Connected components of a graph of any shape, by alternating large and small stars.

Each round hangs the neighbours of a node on the smallest node they know: first the larger
neighbours, then the smaller ones. A chain of n nodes needs a number of rounds that grows
with the logarithm of n, and no node's neighbours are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.session import fresh_work_path, remove_own_folder

#: Tasks over which the edges of one node are spread.
SPREAD = 16


def _with_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Add each node's ``least`` to its edges; a node with very many edges meets it in many tasks."""
    copies = least.select("node", "least", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    return edges.withColumn("part", F.pmod(F.xxhash64("other"), F.lit(SPREAD)).cast("int")).join(copies, ["node", "part"])


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
    return _with_least(both.where("other > node"), least).select(F.col("other").alias("node"), F.col("least").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    moved = _with_least(edges, least).where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.unionByName(least.select("node", F.col("least").alias("other")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has an edge; the component is its smallest node.

    ``edges`` has two columns of one orderable type; direction, repeats and loops don't
    matter, and edges with a NULL end are ignored. Each round is written to the shared
    checkpoint folder, so that a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    loops = edges.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node IS NOT NULL AND other IS NOT NULL")
    current = loops.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    path, state = None, None
    while True:
        written = fresh_work_path(spark, "components")
        current.write.parquet(written)
        if path:
            remove_own_folder(spark, path)
        path, stars = written, spark.read.parquet(written)
        # Loops stand for nodes without other edges and take no part in the stars.
        links = stars.where("node != other")
        found = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            break
        state = found
        alone = stars.where("node = other")
        current = _small_star(_large_star(links).distinct()).distinct().unionByName(alone)
    pairs = stars.select(F.col("node"), F.col("other").alias("component"))
    roots = stars.select(F.col("other").alias("node"), F.col("other").alias("component"))
    return pairs.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
