"""Connected components of a link table, by alternating large-star and small-star steps.

Each step replaces the links of a node by links to its smallest neighbour, so the table never
grows and all nodes end up linked to the smallest node of their component. Every round is written
to the shared folder; no links or labels pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleethealth.llm.storage import written


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = down.groupBy("a").agg(F.min("b").alias("m"))
    others = down.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionByName(low.withColumnRenamed("m", "b")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component.

    ``links`` has columns ``a`` and ``b`` of one ordered type, without nulls. Returns ``node`` and
    ``root`` for every node that is not itself a root. Self-links and repeated links do no harm;
    an empty table gives an empty result.
    """
    now = written(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == before or not state["n"]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        now = written(_small_star(_large_star(now)), "links")
