"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.llm.staging import staged


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long")), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node that links reach) of every node that has an edge to another.

    Each round hangs the larger neighbours of a node, then the smaller ones,
    on the smallest of them; only minima and joins are used, so no node's
    neighbours are gathered. Rounds grow with the logarithm of the longest
    path. Edges with a null end or both ends equal are no links; repeated
    edges count once; no edges give an empty result.
    """
    a, b = F.col(left), F.col(right)
    now = staged(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    before, state = None, _state(now)
    while state != before:
        both = now.union(now.select("v", "u")).toDF("u", "v")
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = staged(small.union(low).distinct(), "edges")
        before, state = state, _state(now)
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
