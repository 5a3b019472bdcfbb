"""The tree of beginnings that conversations share, measured along its Euler tour.

A node is a distinct sequence of first turns; the root is the empty one. The
tour enters and leaves each node once. Ranking that list of arcs gives every
arc's position together with the sums of all weights before it, and what lies
between a node's two arcs is its subtree.

A node is named by its smallest conversation and its depth. So the nodes of
one smallest conversation form a path down the tree, and only the tops of such
paths need their parent looked up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursar.llm.staging import staged

# Turns with numbers in one such range are numbered together; longer conversations span several tasks.
PART_TURNS = 1024
# Arcs contracted together in one task.
BUCKET_ARCS = 500_000
WEIGHTS = ["arcs", "leaves", "saved"]


def turn_digests(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, two hashes of role and text (null is empty), and ``n_words``, the words of the text.

    A word is a run of characters other than space and U+0009 to U+000D. Rows
    without ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return conversations.where("conv_id is not null").select(
        "conv_id",
        "turn",
        F.xxhash64(role, text).alias("one"),
        F.xxhash64(F.lit("other"), text, role).alias("two"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_words"),
    )


def _running(turns: DataFrame, order: list, columns: dict[str, Column], total: Callable) -> DataFrame:
    """``turns`` with each column's total over the conversation's turns up to this one, found part by part."""
    part = ["conv_id", "part"]
    so_far = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy(*part).agg(*[total(c).alias(name) for name, c in columns.items()])
    before = parts.select(*part, *[total(F.col(name)).over(earlier).alias(f"_{name}") for name in columns]).where(" and ".join(f"_{name} is not null" for name in columns))
    turns = turns.withColumns({name: total(c).over(so_far) for name, c in columns.items()}).join(before, part, "left")
    known = {name: (F.when(F.col(f"_{name}").isNull(), F.col(name)), F.col(f"_{name}"), F.col(name)) for name in columns}
    joined = {name: F.coalesce(own, x + y if total is F.sum else x.bitwiseXOR(y)) for name, (own, x, y) in known.items()}
    return turns.withColumns(joined).drop(*[f"_{name}" for name in columns])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``depth``, the place in the conversation from 1: by turn, null first, and equal ones by their hashes."""
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(2**62)))
    order = [F.col("turn").asc_nulls_first(), "one", "two"]
    return _running(turns.withColumn("part", part), order, {"depth": F.lit(1).cast("long")}, F.sum)


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per conversation and depth, with a 128-bit name of its first turns and of those without the last."""
    # Hashes that depend on the place can be added up in any order, hence in parts.
    own = {"a": F.xxhash64("depth", "one", "two"), "b": F.xxhash64("two", "depth", "one")}
    turns = _running(staged(numbered_turns(turns), "turns"), ["depth"], own, F.bit_xor)
    turns = turns.select("conv_id", "depth", "a", "b", "n_words", *[F.col(c).bitwiseXOR(x).alias(f"parent_{c}") for c, x in own.items()])
    zero = F.lit(0).cast("long")
    roots = conversations.where("conv_id is not null").select("conv_id").distinct()
    return turns.unionByName(roots.select("conv_id", *[zero.alias(c) for c in turns.columns[1:]]))


def _ends_digests(beginnings: DataFrame) -> DataFrame:
    """Of each node the SHA-256 of the conversations that end there, fed id by id, so that no list is ever held."""
    key = ["depth", "a", "b"]
    ends = beginnings.groupBy("conv_id").agg(F.max("depth").alias("depth"), *[F.max_by(c, "depth").alias(c) for c in ("a", "b")])

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def hashed():
            rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
            for node, members in groupby(rows, itemgetter(0, 1, 2)):
                digest = hashlib.sha256(str(next(members)[3]).encode())
                for member in members:
                    digest.update(b",%d" % member[3])
                yield *node, digest.hexdigest()

        found = hashed()
        while rows := list(islice(found, 10_000)):
            yield pd.DataFrame(rows, columns=[*key, "ends_sha256"])

    ends = ends.select(*key, "conv_id").repartition(*key).sortWithinPartitions(*key, "conv_id")
    return ends.mapInPandas(digests, "depth long, a long, b long, ends_sha256 string")


def _paths(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The path of each smallest conversation, and of each node the other paths that branch off it.

    Paths: ``conv_id``, depths ``top`` and ``bottom``, the parent's
    ``parent_conv_id`` and the ``next_path`` that branches off the same node.
    Branches: ``conv_id`` and ``depth`` of a node, ``first_path``, ``n_paths``.
    """
    paths = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("depth").alias("bottom"), *[F.min_by(f"parent_{c}", "depth").alias(c) for c in ("a", "b")])
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("top"), "a", "b")
    paths = staged(paths.join(parents, ["top", "a", "b"], "left").drop("a", "b"), "paths")

    # Any number of paths may branch off one node: they are ordered by bucket first, so that no task sorts them all.
    node = ["parent_conv_id", "top"]
    dealt = paths.where("top > 0").withColumn("bucket", F.pmod(F.xxhash64("conv_id"), F.lit(256)))
    firsts = dealt.groupBy(*node, "bucket").agg(F.min("conv_id").alias("first"), F.count("*").alias("n"))
    following = firsts.select(*node, "bucket", F.lead("first").over(Window.partitionBy(*node).orderBy("bucket")).alias("later")).where("later is not null")
    dealt = dealt.withColumn("next_path", F.lead("conv_id").over(Window.partitionBy(*node, "bucket").orderBy("conv_id")))
    dealt = dealt.join(following, [*node, "bucket"], "left").select("conv_id", F.coalesce("next_path", "later").alias("next_path"))
    branches = firsts.groupBy(*node).agg(F.min_by("first", "bucket").alias("first_path"), F.sum("n").alias("n_paths"))
    return paths.join(dealt, "conv_id", "left"), branches.select(F.col("parent_conv_id").alias("conv_id"), (F.col("top") - 1).alias("depth"), "first_path", "n_paths")


def _tour(nodes: DataFrame) -> DataFrame:
    """Two arcs for each node, with the arc that follows and what the node adds to the sums.

    The arc into a node has twice its depth as ``place``, the arc out of it
    one more. The path of the node's own conversation comes first, then the
    others. The last arc is followed by place -1.
    """
    conv, depth, first = F.col("conv_id"), F.col("depth"), F.col("first_path")
    inner = depth < F.col("bottom")

    def arc(conv: Column, place: Column, next_conv: Column, next_place: Column, leaves: Column = F.lit(0), saved: Column = F.lit(0)) -> Column:
        values = {"conv_id": conv, "place": place, "next_conv": next_conv, "next_place": next_place, "arcs": F.lit(1), "leaves": leaves, "saved": saved}
        return F.struct(*[c.cast("long").alias(name) for name, c in values.items()])

    # After the own path, or at once where it ends here, come the other paths, and then the way out.
    onward = F.coalesce(first, conv), F.when(first.isNull(), depth * 2 + 1).otherwise(depth * 2 + 2)
    leaf = (~inner & first.isNull()).cast("long")
    into = arc(conv, depth * 2, F.when(inner, conv).otherwise(onward[0]), F.when(inner, depth * 2 + 2).otherwise(onward[1]), leaf, (F.col("n_convs") - 1) * F.col("n_words"))
    back = F.when(inner, arc(conv, depth * 2 + 3, *onward))
    last = F.col("next_path").isNull()
    above = F.when(F.col("top") == 0, -1).otherwise(F.col("top") * 2 - 1)
    out = F.when(depth == F.col("top"), arc(conv, depth * 2 + 1, F.coalesce("next_path", "parent_conv_id", F.lit(0)), F.when(last, above).otherwise(depth * 2)))
    return nodes.select(F.explode(F.array_compact(F.array(into, back, out))).alias("arc")).select("arc.*")


def _contracted(arcs: pd.DataFrame) -> pd.DataFrame:
    """Join each run of arcs that follow one another here into its first one; the others keep their distance from it."""
    here = pd.MultiIndex.from_frame(arcs[["conv_id", "place"]])
    follower = here.get_indexer(pd.MultiIndex.from_arrays([arcs["next_conv"], arcs["next_place"]]))
    weight = arcs[WEIGHTS].to_numpy()
    linked = np.flatnonzero(follower >= 0)
    head, before = np.arange(len(arcs)), np.zeros_like(weight)
    head[follower[linked]] = linked
    before[follower[linked]] = weight[linked]
    while (head != head[head]).any():
        before += before[head]
        head = head[head]
    tail = np.flatnonzero(follower < 0)
    sums = np.zeros_like(weight)
    sums[head[tail]] = before[tail] + weight[tail]
    joined = arcs[["conv_id", "place"]].assign(head_conv=arcs["conv_id"].to_numpy()[head], head_place=arcs["place"].to_numpy()[head], next_conv=0, next_place=-1)
    for c in ("next_conv", "next_place"):
        joined.iloc[head[tail], joined.columns.get_loc(c)] = arcs[c].to_numpy()[tail]
    return joined.assign(**{c: sums[:, i] for i, c in enumerate(WEIGHTS)}, **{f"{c}_before": before[:, i] for i, c in enumerate(WEIGHTS)})


def rank_list(arcs: DataFrame) -> DataFrame:
    """Of each element of one linked list, the sums of ``WEIGHTS`` over all elements before it.

    An element ``(conv_id, place)`` names its follower ``(next_conv,
    next_place)``. Runs whose elements meet in one task become single
    elements, until one is left; then the way back adds up the distances. The
    first time, elements of one conversation meet. Later, half of all elements,
    drawn anew each time, go where their follower is if that one stays: a
    quarter vanishes however the list runs, so all rounds together cost a few
    times the first.
    """
    schema = ", ".join(f"{c} long" for c in ["conv_id", "place", "head_conv", "head_place", "next_conv", "next_place", *WEIGHTS, *[f"{c}_before" for c in WEIGHTS]])
    element, follower = (F.col("conv_id"), F.col("place")), (F.col("next_conv"), F.col("next_place"))
    rounds = []
    meeting = F.xxhash64("conv_id", F.floor(F.col("place") / PART_TURNS))
    left = arcs.count()
    while left > 1 or not rounds:
        buckets = -(-left // BUCKET_ARCS) or 1
        met = arcs.groupBy(F.pmod(meeting, F.lit(buckets)).alias("bucket")).applyInPandas(_contracted, schema)
        rounds.append(staged(met, "ranks"))
        arcs = rounds[-1].where("conv_id = head_conv and place = head_place").select("conv_id", "place", "next_conv", "next_place", *WEIGHTS)
        left = arcs.count()
        goes, stays = (F.xxhash64(F.lit(len(rounds)), *x) % 2 == 0 for x in (element, follower))
        meeting = F.when(goes & ~stays, F.xxhash64(*follower)).otherwise(F.xxhash64(*element))

    before = [f"{c}_before" for c in WEIGHTS]
    ranked = rounds.pop().select("conv_id", "place", *before)
    for joined in reversed(rounds):
        heads = ranked.toDF("head_conv", "head_place", *[f"head_{c}" for c in before])
        ranked = joined.join(heads, ["head_conv", "head_place"]).select("conv_id", "place", *[(F.col(c) + F.col(f"head_{c}")).alias(c) for c in before])
    return ranked


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations, with what its subtree holds.

    ``turns`` are rows of ``turn_digests``. ``conversations`` may name further
    ``conv_id`` values without any turn; these end at the root. Columns:

    - ``conv_id``, ``depth``: the smallest conversation that begins so, and the number of turns
    - ``parent_conv_id``: the parent's ``conv_id``, null for the root
    - ``n_convs``, ``n_children``: conversations that begin so, and nodes one turn longer
    - ``n_leaves``: nodes without children in the subtree, itself included
    - ``saved_tokens``: words that need no second reading if every node of the subtree is read once
    - ``ends_sha256``: hash of the ids, ascending and joined by commas, of the conversations that end here

    Equal turn numbers are ordered by content; equal rows are separate turns.
    Without conversations the result is empty.
    """
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    beginnings = staged(_beginnings(turns, known), "beginnings")
    first = {c: F.any_value(c).alias(c) for c in ("n_words", "parent_a", "parent_b")}
    nodes = staged(beginnings.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *first.values()), "nodes")
    paths, branches = _paths(nodes)
    nodes = staged(nodes.drop("parent_a", "parent_b").join(paths, "conv_id").join(branches, ["conv_id", "depth"], "left"), "tree")

    ranked = rank_list(staged(_tour(nodes), "tour"))
    spans = ranked.groupBy("conv_id", F.floor(F.col("place") / 2).alias("depth")).agg(*[(F.max(f"{c}_before") - F.min(f"{c}_before")).alias(c) for c in ("leaves", "saved")])
    return (
        nodes.join(spans, ["conv_id", "depth"])
        .join(_ends_digests(beginnings), ["depth", "a", "b"], "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
            "n_convs",
            ((F.col("depth") < F.col("bottom")).cast("long") + F.coalesce("n_paths", F.lit(0))).alias("n_children"),
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
