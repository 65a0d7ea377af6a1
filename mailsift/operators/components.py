"""Connected components of a graph held as a table of links.

Alternating star contraction: in turn, every node hands its larger neighbours,
then its smaller ones, to the smallest neighbour it knows. Each step keeps the
graph connected and flattens it, until every node points straight at the
smallest of its component. Rounds grow with the logarithm of the longest
chain. A hub with many neighbours only takes part in equi-joins and minima,
so no task ever holds all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.sources.files import new_run_dir


def _toward_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links from the neighbours of each node to the smallest of them or itself."""
    if both_ways:
        links = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = links.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
    moved = links.join(smallest, "src")
    if both_ways:
        moved = moved.filter(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = moved.select(F.col("dst").alias("src"), F.col("low").alias("dst")).unionByName(
            smallest.select("src", F.col("low").alias("dst"))
        )
    return moved.filter(F.col("src") != F.col("dst")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every linked node.

    ``links`` has the columns ``src`` and ``dst`` in any direction; repeated
    links and links from a node to itself do no harm, nodes without a link to
    another are not returned. Every round is written to the shared work folder,
    so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    current = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    current = current.filter(F.col("src") != F.col("dst")).distinct()
    state = None
    while True:
        path = new_run_dir(spark, "components")
        current.write.parquet(path)
        current = spark.read.schema(current.schema).parquet(path)
        before, state = state, current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
        current = _toward_smallest(_toward_smallest(current, both_ways=True), both_ways=False)
    stars = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
