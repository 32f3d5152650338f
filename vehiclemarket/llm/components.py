"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclemarket.operators.groups import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's greater neighbours on the least of its neighbourhood."""
    near = _both_ways(links)
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its lesser neighbours on the least of them. Links
    point from the greater node ``a`` to the lesser ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    lesser = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return lesser.unionByName(least.select("a", F.col("root").alias("b"))).where("a <> b")


def connected_components(links: DataFrame, purpose: str) -> DataFrame:
    """``node`` and ``component_id``, the least node it reaches, for every
    node of ``links`` (columns ``a`` and ``b``) that is not itself the least.

    Links may repeat, point either way and join a node with itself; rows with
    a null end are ignored. Every round shuffles the links once each way and
    writes them to the shared scratch folder, so that a lost executor repeats
    one round at most; the number of rounds grows with the logarithm of a
    component's width. Neighbours are reduced to their minimum before the
    shuffle, so a node with very many links is no heavier than another.
    """
    now = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), purpose
    )
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
        seen = state
        now = materialize(_small_star(_large_star(now).distinct()).distinct(), purpose)
