"""Similarity join of documents on their word n-grams: every link of a Jaccard threshold, as connected components.

Texts are compared as sets of hashed n-grams. A prefix filter keeps candidates
few: with all sets in one order, rare n-grams first, two sets that are alike
enough share an n-gram among the first of each. Copies of one set are one
class throughout, and a link inside a component that is known already is not
looked for again, so large groups of near copies do not grow into all their
pairs; no link between components is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.llm.components import connected_components
from bursar.llm.staging import small_side, staged
from bursar.llm.words import chunks, shingles, word_hashes

# N-grams fall into cells by their leading bits; a cell's count stands for the frequency of its n-grams. There are
# more cells than n-grams, up to a table of 2**27, which takes 128 MB in a task. Tables travel compressed, in slices.
LEAST_BITS, MOST_BITS = 12, 27
SLICES = 256
# The level of a cell that was counted once: no other document has its n-gram.
ONCE = 8


def _packed(cells: np.ndarray) -> bytes:
    return zstandard.compress(cells.tobytes(), 1)


def _unpacked(cells: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(cells), np.uint8)


def _ngram_levels(docs: DataFrame, k: int) -> list[bytes]:
    """How frequent the n-grams of each cell are in the whole corpus, in eighths of an octave, as packed slices."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(LEAST_BITS, (size // 3).bit_length()), MOST_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.uint8)
        for batch in batches:
            for _, texts in chunks(batch.column(0)):
                grams, _ = shingles(*word_hashes(texts), k)
                cells, more = np.unique(grams >> np.uint64(64 - bits), return_counts=True)
                total[cells] = np.minimum(total[cells] + more, 255)
        parts = [_packed(part) for part in total.reshape(SLICES, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for part in parts:
            for at, counts in zip(part["slice"], part["counts"], strict=True):
                sums[at] = sums.get(at, np.uint32(0)) + _unpacked(counts)
        levels = [_packed(np.minimum(np.log2(x + np.float32(1)) * 8, 255).astype(np.uint8)) for x in sums.values()]
        yield pd.DataFrame({"slice": list(sums), "levels": levels})

    counted = docs.select("text").mapInArrow(count, "slice int, counts binary").repartition("slice").mapInPandas(add, "slice int, levels binary")
    return [r["levels"] for r in sorted(counted.collect(), key=lambda r: r["slice"])]


def _prefixes(docs: DataFrame, k: int, num: int, den: int, levels: list[bytes]) -> DataFrame:
    """Of each document: the size and digest of its n-gram set, and the n-grams of its prefix, rare ones first.

    Those that occur once in the corpus link nothing: ``skipped`` counts them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = np.concatenate([np.zeros(0, np.uint8), *map(_unpacked, shared.value)])
        shift = np.uint64(65 - len(levels).bit_length())
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                grams, offsets = shingles(*word_hashes(texts), k)
                grams = grams.copy()
                sizes, digests, firsts, skipped = [], [], [], []
                for lo, hi in zip(offsets[:-1], offsets[1:], strict=True):
                    found = np.unique(grams[lo:hi])
                    n = len(found)
                    level = levels[found >> shift]
                    rare_first = np.argsort(level, kind="stable")[: n - -(-num * n // den) + 1 if n else 0]
                    once = np.count_nonzero(level[rare_first] <= ONCE)
                    sizes.append(n)
                    digests.append(hashlib.md5(found.tobytes(), usedforsecurity=False).digest() if n else None)
                    skipped.append(once)
                    firsts.append(found[rare_first[once:]].view(np.int64))
                ends = np.concatenate([[0], np.cumsum([len(x) for x in firsts])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), pa.array(skipped, pa.int32()), pa.ListArray.from_arrays(ends, np.concatenate(firsts))],
                    ["doc_id", "n_shingles", "digest", "skipped", "prefix"],
                )

    return docs.mapInArrow(prefix, "doc_id long, n_shingles int, digest binary, skipped int, prefix array<long>")


def _sets(docs: DataFrame, ids: DataFrame, k: int) -> DataFrame:
    """The whole n-gram sets of the documents named in ``ids``, sorted, as bytes."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                grams, offsets = shingles(*word_hashes(texts), k)
                sets = [np.unique(grams[lo:hi]).tobytes() for lo, hi in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), pa.array(sets, pa.binary())], ["id", "grams"])

    return docs.join(small_side(ids), "doc_id", "left_semi").select("doc_id", "text").mapInArrow(whole, "id long, grams binary")


def _linked(a: np.ndarray, b: np.ndarray, num: int, den: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets is at least num/den."""
    need = -(-num * (len(a) + len(b)) // (num + den))
    if min(len(a), len(b)) < need:
        return False
    # Suffix filter: split both sets at the same pivots; parts of unequal size hold members without a partner.
    if len(a) >= 64:
        pivots = a[len(a) // 8 :: len(a) // 8]
        parts = np.diff(np.searchsorted(a, pivots), prepend=0, append=len(a)) - np.diff(np.searchsorted(b, pivots), prepend=0, append=len(b))
        if len(a) + len(b) - np.abs(parts).sum() < 2 * need:
            return False
    return len(np.intersect1d(a, b, assume_unique=True)) >= need


def _verified(docs: DataFrame, pairs: DataFrame, k: int, num: int, den: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough, each compared once."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = staged(_sets(docs, ids, k), "sets")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            keep = [_linked(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), num, den) for x, y in zip(left, right, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return both.select("a", "b", "left", "right").mapInArrow(verify, "a long, b long")


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5, similarity: tuple[int, int] = (8, 10)) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Words are runs of characters other than space and U+0009 to U+000D, with
    A-Z read as a-z. A document's set holds its distinct runs of ``k`` words;
    with fewer words, the whole sequence is one member. Two documents link if
    the Jaccard similarity of their sets is at least ``similarity``, a
    fraction. ``component_id`` is the smallest id that links reach, the own
    one included.

    A null or wordless text has an empty set and links with nothing. Rows that
    repeat an id count as one document with the links of each; a null id keeps
    its row with the group of its copies, or null. Other columns are not read.
    An empty table gives an empty result.
    """
    num, den = similarity
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    known = staged(_prefixes(docs, k, num, den, _ngram_levels(docs, k)), "prefixes")

    # Equal sets are one class, which its smallest id stands for.
    classes = staged(known.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("rep"), *[F.first(c).alias(name) for c, name in (("n_shingles", "n"), ("skipped", "skipped"), ("prefix", "prefix"))]), "classes")
    postings = classes.where("rep is not null").select("rep", "n", "skipped", F.posexplode("prefix").alias("pos", "gram"))
    postings = postings.select("rep", "n", (F.col("pos") + F.col("skipped")).alias("pos"), "gram").repartition("gram")  # dealt out once, for the lists and the join
    lists = postings.groupBy("gram").agg(F.min(F.struct("rep", "n", "pos")).alias("hub"), F.count("*").alias("size")).where("size > 1").select("gram", "hub")
    shared = staged(postings.join(lists, "gram"), "shared")

    def could_link(x: str, y: str) -> Column:
        """Length and positional filter on two classes that share a prefix n-gram."""
        length = F.expr(f"{den} * least({x}.n, {y}.n) >= {num} * greatest({x}.n, {y}.n)")
        return length & F.expr(f"{num + den} * least({x}.n - {x}.pos, {y}.n - {y}.pos) >= {num} * ({x}.n + {y}.n)")

    # First round: each class against the smallest id that shares a prefix n-gram with it.
    stars = shared.select("rep", F.struct("n", "pos").alias("x"), F.col("hub").alias("y")).where((F.col("rep") != F.col("y.rep")) & could_link("x", "y"))
    stars = stars.groupBy("rep").agg(F.min("y.rep").alias("hub")).select(F.col("hub").alias("a"), F.col("rep").alias("b"))
    stars = staged(stars, "stars")
    links = staged(_verified(docs, stars, k, num, den), "links")
    groups = connected_components(links, "a", "b")

    # Second round: all candidates that are still in different components.
    grouped = shared.join(groups.toDF("rep", "component"), "rep", "left").withColumn("component", F.coalesce("component", "rep")).drop("hub").repartition("gram")
    open_lists = grouped.groupBy("gram").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("gram")
    grouped = staged(grouped.join(open_lists, "gram", "left_semi"), "open")
    x, y = grouped.alias("x"), grouped.alias("y")
    apart = F.expr("x.gram = y.gram and x.rep < y.rep and x.component != y.component")
    rest = x.join(y, apart & could_link("x", "y")).select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")).distinct()
    rest = staged(rest.join(stars, ["a", "b"], "left_anti"), "rest")
    more = _verified(docs, rest, k, num, den)
    groups = connected_components(links.union(more), "a", "b")

    # A document with several texts belongs to several classes; they are one component.
    members = known.select("doc_id", "n_shingles", "digest").join(classes.select("digest", "rep"), "digest", "left")
    members = members.join(groups.toDF("rep", "component"), "rep", "left")
    return members.select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), F.coalesce("component", "rep", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, k: int = 5, similarity: tuple[int, int] = (8, 10)) -> DataFrame:
    """``docs`` without the documents that link, at any remove, to one with a smaller ``doc_id``."""
    spent = link_documents(docs, k=k, similarity=similarity).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(small_side(staged(spent, "copies")), "doc_id", "left_anti").select(docs.columns)
