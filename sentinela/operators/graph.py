"""Connected components and ranks of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.workspace import new_location


def _to_least(links: DataFrame) -> DataFrame:
    """Point every node's neighbours, and the node itself, at the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    near = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.unionByName(least.withColumnRenamed("least", "b")).where(F.col("a") > F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b), where root is the least node that links lead to.

    Nodes may be of any type that can be ordered. In turn, all neighbours of a node and
    only its lesser ones are pointed at the least of them, until each node points straight
    at its root. The number of rounds grows with the logarithm of a component's size. Every
    round writes its links to the session's shared folder, so a lost executor never costs
    more than one round. Null nodes, repeated links and links to oneself are ignored.
    """
    spark, folder, turn = links.sparkSession, new_location(links.sparkSession, "components"), 0

    def written(rows: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
        nonlocal turn
        turn += 1
        rows.write.parquet(f"{folder}/{turn}")
        rows = spark.read.schema(rows.schema).parquet(f"{folder}/{turn}")
        mark = rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return rows, tuple(mark)

    current, mark = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        current, _ = written(_to_least(both))
        current, new_mark = written(_to_least(current))
        if new_mark == mark:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        mark = new_mark


def _passed_on(shares: DataFrame, gains: DataFrame) -> DataFrame:
    """What each node gains when all nodes pass their last gains on.

    The gains are shuffled, as a broadcast would take them through the driver at every step.
    """
    passed = shares.join(gains.select(F.col("node").alias("a"), "gain").hint("shuffle_hash"), "a")
    return passed.groupBy(F.col("b").alias("node")).agg(F.lit(0).cast("long").alias("followers"), F.sum(F.col("gain") * F.col("share")).alias("gain"))


def link_ranks(links: DataFrame, damping: float = 0.85, error: float = 1e-4) -> DataFrame:
    """(node, score, followers) for every node of `links` (a, b), where a passes its score on to the nodes b it leads to.

    A node's score is its share of `1 - damping`, plus `damping` times what it receives: each
    node divides its score equally among the nodes that it leads to, and those that lead
    nowhere divide theirs among all. Scores add up to 1. `followers` counts the nodes that
    lead to a node. Null nodes, repeated links and links to oneself are ignored.

    What nodes without links give to all raises every score by one factor, so it is left to
    the final division by the sum. Until then each node starts with 1 and passes only its last
    gain on. All further gains together are at most the last ones times damping / (1 - damping),
    and no node has less than 1, so the loop ends when that product is below half the relative
    error allowed. Every step's gains are written to the session's shared folder.
    """
    spark, folder = links.sparkSession, new_location(links.sparkSession, "ranks")
    links.where("a <> b").select("a", "b").distinct().write.parquet(f"{folder}/links")
    links = spark.read.schema(links.select("a", "b").schema).parquet(f"{folder}/links")
    shares = links.groupBy("a").agg((F.lit(damping) / F.count("*")).alias("share"))
    links.join(shares, "a").write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")
    followers = links.select(F.col("b").alias("node"), F.lit(1).alias("n")).unionByName(links.select(F.col("a").alias("node"), F.lit(0).alias("n")))
    gains = followers.groupBy("node").agg(F.sum("n").alias("followers"), F.lit(1.0).alias("gain"))
    step = 0
    while True:
        gains.write.parquet(f"{folder}/gains/step={step}")
        gains = spark.read.parquet(f"{folder}/gains/step={step}")
        left = gains.agg(F.sum("gain")).first()[0] or 0.0
        if left * damping / (1 - damping) <= error / 2:
            break
        gains = _passed_on(shares, gains)
        step += 1
    scores = spark.read.parquet(f"{folder}/gains").groupBy("node").agg(F.sum("gain").alias("score"), F.sum("followers").alias("followers"))
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("node", (F.col("score") / F.lit(total)).alias("score"), "followers")
