"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.session import scratch_path


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them.  With ``both_ways`` only neighbours
    larger than the node move, otherwise only links from larger to smaller nodes count."""
    spark = links.sparkSession
    around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if both_ways:
        around = around.union(around.select("b", "a"))
    path = scratch_path(spark, "smallest")
    around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).write.parquet(path)
    near = around.join(spark.read.parquet(path), "a")  # read back, so that Spark can split a node with very many links
    if both_ways:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return near.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns a and b of one type, not null): the
    smallest node that can be reached.  Links turn into stars around the smallest nodes, a
    logarithmic number of rounds; each round's links are written, so that a lost executor costs one round."""
    spark = links.sparkSession
    links = links.where("a != b")
    before = None
    while True:
        path = scratch_path(spark, "links")
        _to_smallest(_to_smallest(links, True), False).write.parquet(path)
        links = spark.read.parquet(path)
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select("b").distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
        before = now
