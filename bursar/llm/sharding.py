"""A uniformly random order of a table, in shards whose sizes differ by one row at most.

Rows are dealt into blocks. How many rows of each block go to each shard is
drawn from the hypergeometric distribution, as a shuffle of the whole table
would have it; blocks are then permuted on their own, exchanged by these
counts, and permuted again inside their shards.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursar.llm.staging import small_side, staged

# Rows that one task puts in order; more rows make more blocks.
BLOCK_ROWS = 250_000


def communication_matrix(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """How many rows of each block go to each shard: a random table with the blocks' sizes and even shard sizes as its sums."""
    draw, total = np.random.default_rng(seed), sum(blocks)
    room = np.full(shards, total // shards)
    room[: total % shards] += 1
    matrix = np.zeros((len(blocks), shards), np.int64)
    for i, size in enumerate(blocks):
        matrix[i] = draw.multivariate_hypergeometric(room, size, method="marginals")
        room -= matrix[i]
    return matrix


def _dealt(seed: int, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "_row"), F.lit(parts))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard, gapless from 0.

    Every order of the table is equally likely up to the hash's quality, and
    the same written rows and seed give the same one. Repeated rows are rows
    of their own. Columns named like the two new ones are replaced. An empty
    table gives an empty result.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = staged(rows.select(*names, F.monotonically_increasing_id().alias("_row")), "rows")
    total = rows.count()
    parts = max(1, -(-total // BLOCK_ROWS))

    sizes = {r["_block"]: r["count"] for r in rows.groupBy(_dealt(seed, parts).alias("_block")).count().collect()}
    ends = np.cumsum(communication_matrix([sizes.get(i, 0) for i in range(parts)], shards, seed), axis=1)
    listed = json.dumps([{"_block": i, "_ends": x} for i, x in enumerate(ends.tolist())])
    matrix = rows.sparkSession.range(1).select(F.inline(F.from_json(F.lit(listed), "array<struct<_block:long,_ends:array<long>>>")))

    local = F.row_number().over(Window.partitionBy("_block").orderBy(F.xxhash64(F.lit(seed + 1), "_row"), "_row"))
    permuted = rows.withColumn("_block", _dealt(seed, parts)).withColumn("_rank", local).join(small_side(matrix, parts * shards), "_block")
    exchanged = permuted.withColumn("shard", F.expr("size(filter(_ends, e -> e < _rank))")).drop("_block", "_rank", "_ends")
    exchanged = staged(exchanged.withColumn("_cell", _dealt(seed + 2, max(1, -(-parts // shards)))), "exchanged")

    cells = exchanged.groupBy("shard", "_cell").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("_cell")) - F.col("count")
    cells = staged(cells.select("shard", "_cell", before.alias("_before")), "cells")
    again = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(F.xxhash64(F.lit(seed + 3), "_row"), "_row"))
    placed = exchanged.withColumn("_rank", again).join(small_side(cells), ["shard", "_cell"])
    return placed.select(*names, "shard", (F.col("_before") + F.col("_rank") - 1).alias("slot"))
