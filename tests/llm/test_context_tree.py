"""Text probabilities of the context tree against a recursive version with one dictionary entry per count.

All texts are invented for these tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bursar.llm import context_tree

DEPTH = context_tree.DEPTH


def texts():
    draw = random.Random(3)
    words = ["river", "stone", "Amber", "été", "of", "the", "a\x00b"]
    made = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 30))) for _ in range(40)]
    return [*made, None, "", " \n", "x", "zz top", made[0], made[0].upper(), "the " * 3000]


def bits(text):
    """Each bit of the text and its end, with the bytes before its byte, latest first, and the bits before it."""
    data = [255] * DEPTH + list((text or "").encode()) + [255]
    for i in range(DEPTH, len(data)):
        for k in range(8):
            yield tuple(data[i - DEPTH : i][::-1]), format(data[i], "08b")[:k], data[i] >> (7 - k) & 1


def brute_force(training, scored):
    counts, contexts = Counter(), {}
    for text in training:
        for context, before, bit in bits(text):
            for d in range(DEPTH + 1):
                counts[context[:d], before, bit] += 1
                if d:
                    contexts.setdefault((context[: d - 1], before), set()).add(context[:d])

    def own(context, before):
        a, b = counts[context, before, 0], counts[context, before, 1]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @cache
    def below(context, before):
        return sum(weighted(x, before) for x in contexts.get((context, before), ()))

    @cache
    def weighted(context, before):
        if len(context) == DEPTH:
            return own(context, before)
        x, y = own(context, before), below(context, before)
        return max(x, y) + math.log1p(math.exp(-abs(x - y))) - math.log(2)

    def probability(context, before, bit, d=0):
        a, b = counts[context[:d], before, 0], counts[context[:d], before, 1]
        estimate = ((a, b)[bit] + 0.5) / (a + b + 1)
        if d == DEPTH:
            return estimate
        share = 1 / (1 + math.exp(min(700, below(context[:d], before) - own(context[:d], before))))
        return share * estimate + (1 - share) * probability(context, before, bit, d + 1)

    return [sum(math.log10(probability(*x)) for x in bits(text)) for text in scored]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(i, t, i % 3 == 0, "clash", 1) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, unseen boolean, block string, key int")
    return {r["doc_id"]: r for r in context_tree.score_texts(docs, F.col("unseen")).collect()}


def test_scores_equal_the_recursive_version(scored):
    all_texts = texts()
    expected = brute_force([t for i, t in enumerate(all_texts) if i % 3], all_texts)
    assert len(scored) == len(all_texts)
    for i, score in enumerate(expected):
        assert scored[i]["score"] == pytest.approx(score, rel=1e-6), all_texts[i]
        assert scored[i]["held_out"] == (i % 3 == 0)


def test_word_scores(scored):
    def tokens(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for c in "\t\n\x0b\x0c\r":
            lower = lower.replace(c, " ")
        return [*filter(None, lower.split(" ")), None]

    counts = Counter(w for i, t in enumerate(texts()) if i % 3 for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    for i, text in enumerate(texts()):
        row = scored[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens(text)), sum(w in counts for w in tokens(text)), n)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens(text)))


def test_no_rows_and_no_training_rows(spark):
    docs = spark.createDataFrame([(None, "ab"), (1, None), (1, None)], "doc_id long, text string")
    assert context_tree.score_texts(docs.where("false"), F.lit(True)).collect() == []
    found = sorted(context_tree.score_texts(docs, F.lit(True)).collect(), key=lambda r: r["score"])
    assert [r["score"] for r in found] == pytest.approx([-24 * math.log10(2), -8 * math.log10(2), -8 * math.log10(2)])
    assert {(r["train_tokens"], r["n_known"], r["base_score"]) for r in found} == {(0, 0, 0.0)}


def test_unseen_texts_cost_more_than_known_ones_and_less_than_even_bits(scored):
    assert scored[45]["score"] < 0
    assert scored[47]["bits_per_byte"] < 0.5


def test_counts_merged_early_are_the_same(monkeypatch):
    texts = pa.array(["to be or not", "to be", "or not to be"] * 40)
    rows = {"block": pa.array([3] * 120, pa.int32()), "held_out": pa.array([False, True, False] * 40), "text": texts}
    batches = pa.table(rows).to_batches(max_chunksize=7)
    found = []
    for waiting in (0, context_tree.MERGE_ROWS):
        monkeypatch.setattr(context_tree, "MERGE_ROWS", waiting)
        found.append(pa.Table.from_batches(context_tree._block_counts(iter(batches))).sort_by("key").to_pylist())
    assert found[0] == found[1] and len({r["key"] for r in found[0]}) == len(found[0])


def test_a_block_asks_each_part_in_one_row():
    letters = "".join(random.Random(5).choices("ab", k=900))
    rows = {"block": pa.array([3] * 2, pa.int32()), "held_out": pa.array([False, True]), "text": pa.array([letters, letters[::-1]])}
    batches = pa.table(rows).to_batches()
    asked = pa.Table.from_batches(context_tree._asked(iter(batches)))
    counts = pa.Table.from_batches(context_tree._block_counts(iter(batches))).sort_by("key")
    parts = asked["part"].to_pylist()
    assert len(set(parts)) == len(parts) < len(counts) / 5
    assert context_tree._unpack(asked["keys"]).tolist() == counts["key"].to_pylist()
    assert context_tree._unpack(asked["n"]).tolist() == counts["n"].to_pylist()
