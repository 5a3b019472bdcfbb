"""Mixing of sources: weights between the sources' own shares and equal ones, realised as whole and partial passes.

A source's weight is its share of the tokens raised to an exponent. Each
source is dealt into blocks by a hash; a pass over it is a random permutation
of its blocks, and the last pass ends where the source's token budget does.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursar.llm.staging import small_side, staged

# A source's budget is met to about half a block.
BLOCKS = 256
_SECTIONS = 16


def bytes_in_fours(text: Column) -> Column:
    """A text's tokens at the usual rate of four bytes each, one at least; a null text counts as empty."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def _narrowed(test: Callable[[list[float]], list[bool]], low: float = 0.0, high: float = 1.0) -> float:
    """The smallest exponent that passes ``test``, which every larger one passes too: bisection at several points a step."""
    while high - low > 1e-6:
        points = [low + (high - low) * i / _SECTIONS for i in range(_SECTIONS + 1)]
        first = next((i for i, good in enumerate(test(points)) if good), _SECTIONS)
        low, high = points[max(first - 1, 0)], points[first]
        if first == 0:
            return low
    return high


def mixing_exponent(sources: DataFrame, most_repeats: float | None = None, entropy: float | None = None) -> float:
    """The exponent, 0 (equal weights) to 1 (the sources' own shares), for a table with each source's ``share``.

    With ``most_repeats``, the flattest weights for which the smallest source
    is read at most so many times when the largest is read once. With
    ``entropy`` (in nats), the weights whose entropy comes closest to it from
    below. With both, the larger exponent; with neither, 1.
    """
    found = [] if most_repeats or entropy is not None else [1.0]
    if most_repeats:
        top, least = sources.agg(F.max("share"), F.min("share")).first()
        found.append(_narrowed(lambda points: [(1 - a) * math.log(top / least) <= math.log(most_repeats) for a in points]))
    if entropy is not None:

        def flat_enough(points: list[float]) -> list[bool]:
            sums = [F.sum(F.pow("share", F.lit(a))) for a in points] + [F.sum(F.pow("share", F.lit(a)) * a * F.log("share")) for a in points]
            row = sources.agg(*sums).first()
            return [math.log(z) - s / z <= entropy + 1e-9 for z, s in zip(row[: len(points)], row[len(points) :], strict=True)]

        found.append(_narrowed(flat_enough))
    return max(found)


def mix_sources(
    docs: DataFrame,
    most_repeats: float | None = None,
    entropy: float | None = None,
    budget: int | None = None,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """``docs`` in the mixture's proportions, with ``mix_pass`` (from 0) and ``mix_position`` (0 to 1).

    Sorted by ``mix_position``, the rows are the mixture's stream: every source
    is spread over it evenly, in a new random order each pass. Without
    ``budget`` (in tokens) the mixture is as large as it takes to keep every
    document at least once; with one, large sources may be cut.

    ``tokens`` counts a row's tokens (default: a quarter of ``text``'s bytes).
    Rows with a null source form one source of their own. Columns named like
    the two new ones are replaced. An empty table gives an empty result.
    """
    plain = docs.drop("mix_pass", "mix_position")
    named = plain.withColumns(
        {
            "_source": F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")),
            "_block": F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(BLOCKS)),
        }
    )
    blocks = staged(named.select("_source", "_block", (bytes_in_fours(F.col("text")) if tokens is None else tokens).alias("n")).groupBy("_source", "_block").agg(F.sum("n").alias("n")), "blocks")
    total = blocks.agg(F.sum("n")).first()[0]
    sources = blocks.groupBy("_source").agg(F.sum("n").alias("size")).withColumn("share", F.col("size") / F.lit(total))
    if total is None:
        return plain.withColumns({"mix_pass": F.lit(0), "mix_position": F.lit(0.0)})
    power = mixing_exponent(sources, most_repeats, entropy)
    weight = F.pow("share", F.lit(power))
    if budget is None:
        passes = F.pow(F.col("share") / sources.agg(F.max("share")).first()[0], F.lit(power - 1))
    else:
        passes = weight / F.lit(sources.agg(F.sum(weight)).first()[0]) * budget / F.col("size")

    # Each pass permutes the blocks anew; of the last one, those blocks stay whose middle lies within the budget.
    plan = blocks.join(sources.withColumn("passes", passes), "_source").withColumn("mix_pass", F.explode(F.expr("sequence(0, int(ceil(passes)) - 1)")))
    order = Window.partitionBy("_source", "mix_pass").orderBy(F.xxhash64(F.lit(seed + 1), "mix_pass", "_source", "_block"))
    before = F.col("mix_pass") + (F.sum("n").over(order) - F.col("n")) / F.col("size")
    plan = plan.withColumns({"_before": before, "_width": F.col("n") / F.col("size")}).where("_before + _width / 2 <= passes + 1e-9")
    plan = staged(plan.select("_source", "_block", "mix_pass", (F.col("_before") / F.col("passes")).alias("_before"), (F.col("_width") / F.col("passes")).alias("_width")), "mixture")

    within = F.pmod(F.xxhash64(F.lit(seed + 2), "mix_pass", id_col), F.lit(1 << 20)) / (1 << 20)
    mixed = named.join(small_side(plan), ["_source", "_block"]).withColumn("mix_position", F.least(F.col("_before") + F.col("_width") * within, F.lit(1.0)))
    return mixed.select(*plain.columns, "mix_pass", "mix_position")
