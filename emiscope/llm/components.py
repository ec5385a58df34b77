"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emiscope.session import fresh_output_dir
from emiscope.sources.tables import write_table


def _hang_larger(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour (or itself)."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them; links have a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b, integers).

    The component is named by its smallest node. Links are re-hung step by
    step on smaller nodes until every node hangs on the smallest one of its
    component; the number of steps grows with the logarithm of the longest
    chain. Each step is written to the shared folder, so a lost executor costs
    one step, and only two numbers per step come to the driver.
    """
    spark = links.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return write_table(df.where("a != b").distinct(), fresh_output_dir(spark, "links"))

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = state(links)
    while before[0]:
        links = stored(_hang_smaller(_hang_larger(links).where("a != b").distinct()))
        now = state(links)
        if now == before:
            break
        before = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b")).distinct())
