"""Connected components of an edge list, computed by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrev.session import stage_table


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _among_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.toDF("u", "v")).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour that has none itself, or none."""
    ends = edges.select("u", F.lit(1).alias("above"), F.lit(0).alias("below")).union(edges.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("u").agg((F.sum("above") + F.max("below")).alias("n")).where("n > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of all nodes with a link; the component is its smallest node.

    ``edges`` has two columns of the same ordered type. Direction, repeats and
    links of a node to itself do not matter; links with a null are ignored. Each
    round is written to the shared folder, so a lost executor costs one round.
    """
    spark = edges.sparkSession
    linked = edges.toDF("u", "v").where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    at = linked.distinct()
    while True:
        at = stage_table(spark, _among_smaller(_to_smallest(at)), "component-links")
        if _are_stars(at):
            break
    return at.toDF("node", "component").union(at.select("v", "v").distinct())
