"""Connected components of graphs whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame) -> bool:
    """Whether every node with a link up has one alone, to a node without any."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def components(links: DataFrame, work: str) -> DataFrame:
    """Each linked node with the smallest node of its component: columns node, root.

    `links` has columns a and b of one orderable type. Each round ties the
    larger neighbours of every node to its smallest neighbour, then the smaller
    ones, until every node hangs on its root alone; that takes a number of
    rounds that grows with the logarithm of the longest path. Rounds are written
    under `work`, so that lost executors cost one round at most.
    """
    spark = links.sparkSession

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    # Every link hangs a larger node on a smaller one.
    links = kept(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "0")
    step = 0
    while not _stars(links):
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a and b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = kept(large.unionAll(least.where("a != least").select("a", F.col("least").alias("b"))), f"{step}-tied")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        step += 1
        links = kept(small.unionAll(least.select("a", F.col("least").alias("b"))).distinct(), str(step))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
