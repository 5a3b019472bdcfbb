"""A quality classifier: gradient-boosted trees over statistics of a document's text.

Spark trains the trees on histograms of a bounded sample of labelled
documents. They are then laid out as flat arrays, and numpy moves all texts of
a batch down a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.llm.staging import staged
from bursar.llm.words import chunks, shingles, text_bytes, word_hashes

# Labelled documents that the trees are fitted on, at most about so many.
TRAINING_ROWS = 20_000
TREES, DEPTH = 25, 4

_KINDS = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "symbol": b"#*$%&|<>{}[]=+_~^\\@/",
    "stop": b".!?",
    "shout": b"!?",
    "comma": b",;:",
    "space": b" \t\r",
    "line": b"\n",
    "letter_bytes": range(128, 256),
}
FEATURES = ["log_bytes", "log_words", "word_bytes", *_KINDS, "line_words", "distinct_words", "distinct_pairs", "distinct_fives", "repeated_next"]


def document_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text, of its whole length; an empty or null text has only zeros."""
    rows = [np.zeros((0, len(FEATURES)))]
    for _, part in chunks(texts):
        data, offsets = text_bytes(part)
        words, firsts = word_hashes(part, lower=False)
        n, w = np.diff(offsets), np.diff(firsts)
        size, count = np.maximum(n, 1), np.maximum(w, 1)
        columns = [np.log1p(n), np.log1p(w), n / count]
        for kind in _KINDS.values():
            is_kind = np.zeros(256, np.int64)
            is_kind[list(kind)] = 1
            seen = np.concatenate([[0], np.cumsum(is_kind[data])])
            columns.append((seen[offsets[1:]] - seen[offsets[:-1]]) / size)
        columns.append(w / (1 + columns[3 + list(_KINDS).index("line")] * size))
        for k in (1, 2, 5):
            grams, at = (words, firsts) if k == 1 else shingles(words, firsts, k)
            columns.append(np.array([len(np.unique(grams[a:b])) / max(b - a, 1) for a, b in zip(at[:-1], at[1:], strict=True)]))
        same = np.concatenate([[0], np.cumsum(np.append(words[1:] == words[:-1], False))]) if len(words) else np.zeros(1, np.int64)
        columns.append((same[np.maximum(firsts[1:] - 1, firsts[:-1])] - same[firsts[:-1]]) / count)
        rows.append(np.where(n[:, None] > 0, np.stack(columns, axis=1), 0.0))
    return np.concatenate(rows)


@dataclass(frozen=True)
class Forest:
    """Trees as flat arrays: node i splits on ``feature[i]`` at ``threshold[i]``, or is a leaf if ``left[i]`` is i itself."""

    prior: float = 1.0
    feature: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    threshold: np.ndarray = field(default_factory=lambda: np.zeros(0))
    left: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    right: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    value: np.ndarray = field(default_factory=lambda: np.zeros(0))
    roots: tuple[int, ...] = ()

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 of each row."""
        if not self.roots:
            return np.full(len(rows), self.prior)
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(DEPTH):
                at = np.where(rows[each, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += self.value[at]
        return 1 / (1 + np.exp(-2 * total))


def _flattened(model) -> Forest:
    nodes: list[list[float]] = []

    def lay(node, weight: float) -> int:
        at = len(nodes)
        nodes.append([0, 0.0, at, at, weight * node.prediction()])
        if node.subtreeDepth():
            nodes[at][:2] = node.split().featureIndex(), node.split().threshold()
            nodes[at][2:4] = lay(node.leftChild(), weight), lay(node.rightChild(), weight)
        return at

    roots = tuple(lay(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights, strict=True))
    feature, threshold, left, right, value = zip(*nodes, strict=True)
    return Forest(0.5, np.array(feature, np.int64), np.array(threshold), np.array(left, np.int64), np.array(right, np.int64), np.array(value), roots)


def train_quality_model(labelled: DataFrame, text_col: str = "text", label_col: str = "label") -> Forest:
    """Fit the trees on rows of a text and its label, 0 or 1.

    Rows with another label or none are left out. With more than
    ``TRAINING_ROWS`` a random part of about that size is used. If only one
    label occurs, every text gets its share, and 1.0 without any label.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    count, mean = rows.agg(F.count("*"), F.avg("label")).first()
    if not count or mean in (0.0, 1.0):
        return Forest(1.0 if mean is None else mean)
    if count > TRAINING_ROWS:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(count)) < TRAINING_ROWS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = document_statistics(batch.column("text"))
            lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(FEATURES), found.ravel())
            yield pa.RecordBatch.from_arrays([lists, batch.column("label")], ["statistics", "label"])

    measured = staged(rows.mapInArrow(measure, "statistics array<double>, label int"), "statistics")
    trainer = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, maxBins=64, minInstancesPerNode=5, seed=7, checkpointInterval=-1)
    data = measured.coalesce(4).select(array_to_vector("statistics").alias("features"), "label").cache()
    try:
        return _flattened(trainer.fit(data))
    finally:
        data.unpersist()


def quality_score(text: Column, model: Forest) -> Column:
    """The probability, 0 to 1, that a text has label 1; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(document_statistics(texts)))

    return score(text)
