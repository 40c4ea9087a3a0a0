"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each linked node can reach.

    `links` has two columns `a` and `b` of one ordered type. Each round turns every node's
    neighbourhood into a star around its smallest member, first for the larger neighbours and then
    for the smaller ones, which at least halves long chains. It ends when a round changes nothing.
    All rounds are tables under `folder`, so a lost executor costs at most one step.

    Returns `node` and `root`, with a row for each node that has a link to another one.
    """
    spark, step = links.sparkSession, 0

    def saved(table: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        table.write.parquet(f"{folder}/links-{step}")
        return spark.read.parquet(f"{folder}/links-{step}")

    def star(down: DataFrame, large: bool) -> DataFrame:
        """Link the neighbours of each node to the smallest of them. `down` runs from larger to smaller nodes."""
        near = down.unionAll(down.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else down
        least = saved(near.groupBy("a").agg(F.least("a", F.min("b")).alias("root")))
        joined = near.join(least, "a")
        if large:
            moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).unionAll(least.select("a", F.col("root").alias("b")))
        return saved(moved.filter("a != b").distinct())

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    table = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(table)
    while before[0]:
        table = star(star(table, large=True), large=False)
        after = state(table)
        if after == before:
            break
        before = after
    return table.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        table.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
