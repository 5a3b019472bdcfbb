"""Language-model scores by context-tree weighting, beside those of a unigram word model.

A byte is predicted bit by bit. For every bit the tree holds, for each suffix
of the bytes before it, how often a 0 and a 1 followed in the training texts.
A Krichevsky-Trofimov estimate turns the two counts into a probability, and
the estimates of all depths are mixed by how well each has explained the
training texts. The result is the probability of a text, bytes and end.

Byte runs are counted in blocks of texts; the tree is summed and weighted in
parts that share their two latest bytes, and each block gets back only the
entries that its texts ask for. So no task or driver holds the counts of the
whole corpus. What a block and a part exchange is one row with packed numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.llm.staging import staged
from bursar.llm.words import chunks, text_bytes, word_hashes

# Bytes before a byte that can foretell it.
DEPTH = 5
# Texts of about so many bytes are counted and scored together.
BLOCK_BYTES = 24 << 20
# Counts of a block wait for merging until there are so many more than merged ones.
MERGE_ROWS = 1 << 19
# This byte occurs in no UTF-8 text: it stands before the first byte and ends the text.
EDGE = 255
END_WORD = np.int64(-1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for positive numbers, by Stirling's series from 8 upwards."""
    low = x < 8
    y = np.where(low, x + 8, x)
    out = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    if low.any():
        out[low] -= np.log(x[low, None] + np.arange(8)).sum(1)
    return out


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The logarithm of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _shorter(nodes: np.ndarray) -> np.ndarray:
    """The same bit after one byte less: a node is its context, latest byte first, and then the bits before its own."""
    return nodes >> 16 << 8 | nodes & 255


class Part:
    """The nodes of a tree from one depth down to ``DEPTH``, over the given runs.

    ``runs`` are distinct numbers of ``DEPTH`` + 1 bytes: the context, latest
    byte first, then the byte that follows it.
    """

    def __init__(self, runs: np.ndarray, counts: np.ndarray, top: int):
        bits = np.arange(8)
        byte = runs[:, None] & 255
        codes = runs[:, None] >> 8 << 8 | 1 << bits | byte >> (8 - bits)
        self.ones = (byte >> (7 - bits) & 1).astype(bool)
        nodes, self.at = np.unique(codes, return_inverse=True)
        self.at = self.at.reshape(codes.shape)
        weight = np.broadcast_to(counts[:, None], codes.shape)
        zeros, ones = (np.bincount(self.at[x], weight[x], len(nodes)) for x in (~self.ones, self.ones))
        own = _log_estimate(zeros, ones)
        # At the full depth nothing lies below: a node is its own estimate.
        self.levels = [(zeros, ones, np.ones(len(nodes)), None)]
        log_weighted = own
        for _ in range(DEPTH - top):
            nodes, up = np.unique(_shorter(nodes), return_inverse=True)
            zeros, ones, below = (np.bincount(up, x, len(nodes)) for x in (zeros, ones, log_weighted))
            log_weighted, share = weighted(zeros, ones, below)
            self.levels.append((zeros, ones, share, up))
        self.nodes, self.log_weighted = nodes, log_weighted

    def log10_costs(self, mixed: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """The log10 probability of each run's last byte, given for each top node what the depths above it have mixed and left."""
        for i, (zeros, ones, share, _) in reversed(list(enumerate(self.levels))):
            mixed, rest = mixed + rest * share * (ones + 0.5) / (zeros + ones + 1), rest * (1 - share)
            if i:
                up = self.levels[i][3]
                mixed, rest = mixed[up], rest[up]
        one = mixed[self.at]
        return np.log10(np.where(self.ones, one, 1 - one)).sum(1)


def weighted(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weighted log probability of nodes with deeper ones, and the share of their own estimate in the next prediction."""
    own = _log_estimate(zeros, ones)
    both = np.logaddexp(own, below)
    return both - np.log(2), np.exp(own - both)


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The run that ends at each byte of all texts and at their ends, whether the place is one to predict, and where each text starts."""
    data, offsets = text_bytes(texts)
    n = len(texts)
    spread = np.full(len(data) + DEPTH * (n + 1), EDGE, np.uint8)
    starts = offsets[:-1] + DEPTH * np.arange(1, n + 1)
    spread[np.arange(len(data)) + np.repeat(DEPTH * np.arange(1, n + 1), np.diff(offsets))] = data
    runs = spread[DEPTH:].astype(np.int64)
    for back in range(1, DEPTH + 1):
        runs |= spread[DEPTH - back : len(spread) - back].astype(np.int64) << 8 * (DEPTH + 1 - back)
    real = np.ones(len(runs), bool)
    ends = starts + np.diff(offsets) - DEPTH
    for gap in range(1, DEPTH):
        real[ends + gap] = False
    return runs, real, starts - DEPTH


def _count(keys: np.ndarray, trained: np.ndarray) -> pa.Table:
    """How often keys of 63 bits stand at trained places and, with 0, those that stand elsewhere; a key may have both."""
    found, counts = np.unique(keys << 1 | trained, return_counts=True)
    return pa.table({"key": found >> 1, "n": counts * (found & 1)})


def _merged(parts: list[pa.Table]) -> pa.Table:
    """The counts of several parts, summed by key."""
    total = pa.concat_tables(parts).group_by("key", use_threads=False).aggregate([("n", "sum")])
    return total.select(["key", "n_sum"]).rename_columns(["key", "n"])


def _summed(counts: Iterable[pa.Table]) -> pa.Table:
    """The merged counts of many parts. They share most of their keys, so they are merged before they take much more room than their sum."""
    parts, merged = [], 0
    for part in counts:
        parts.append(part)
        if sum(map(len, parts)) > 2 * merged + MERGE_ROWS:
            parts = [_merged(parts)]
            merged = len(parts[0])
    return _merged(parts).combine_chunks()


def _pack(numbers: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Numbers of 8 bytes as one binary value for each stretch; ``starts`` ends with their count."""
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer((8 * starts).astype(np.int32)), pa.py_buffer(numbers)])


def _unpack(packed: pa.Array | pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    """All numbers of packed values in a row."""
    chunks = packed.chunks if isinstance(packed, pa.ChunkedArray) else [packed]
    return np.concatenate([text_bytes(x.cast(pa.binary()))[0].view(kind) for x in chunks] or [np.zeros(0, kind)])


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number with the sign bit and the next one set for each word, and where each text's words start."""
    hashes, offsets = word_hashes(texts)
    return (hashes | np.uint64(3 << 62)).view(np.int64), offsets


class Lookup:
    """The values of many distinct keys: keys lie in the order of their hashes, and a search starts at the first of a hash."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = len(keys).bit_length() + 1
        hashes = self._hashes(keys)
        order = np.argsort(hashes, kind="stable")
        self.keys, self.values = keys[order], values[order]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(hashes, minlength=1 << self.bits))]).astype(np.int32)

    def _hashes(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        """The value of each wanted key; all of them are present."""
        at = self.first[self._hashes(wanted)]
        missed = np.flatnonzero(self.keys[at] != wanted)
        while len(missed):
            at[missed] += 1
            missed = missed[self.keys[at[missed]] != wanted[missed]]
        return self.values[at]


def _block_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the texts of one block ask for, bytes runs and words, with the counts in its training texts."""
    block = None

    def counts() -> Iterator[pa.Table]:
        nonlocal block
        for batch in batches:
            if not batch.num_rows:
                continue
            block = batch.column("block")[0].as_py()
            learn = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            for at, texts in chunks(batch.column("text")):
                own = learn[at : at + len(texts)]
                runs, real, starts = _runs(texts)
                yield _count(runs[real], np.repeat(own, np.diff(starts, append=len(runs)))[real])
                words, offsets = _words(texts)
                yield _count(words, np.repeat(own, np.diff(offsets)))
                yield _count(np.full(len(own), END_WORD), own)

    total = _summed(counts())
    pa.default_memory_pool().release_unused()  # the worker process lives on
    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(total), block, np.int32)), total["key"].chunk(0), total["n"].chunk(0)], ["block", "key", "n"])


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of one block, a row for each part of the tree (by its two latest bytes) and of the words (below 0)."""
    for counts in _block_counts(batches):
        keys, n = (counts.column(c).to_numpy() for c in ("key", "n"))
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        parts = np.where(keys < 0, keys >> 54, keys >> 8 * (DEPTH - 1))
        starts = np.flatnonzero(np.diff(parts, prepend=parts[0] - 1, append=parts[-1] + 1))
        blocks = counts.column("block").slice(0, len(starts) - 1)
        yield pa.RecordBatch.from_arrays([blocks, pa.array(parts[starts[:-1]].astype(np.int32)), _pack(keys, starts), _pack(n, starts)], ["block", "part", "keys", "n"])


def _part_counts(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of one part in order, and their counts in all blocks."""
    total = _summed(pa.table({"key": _unpack(b.column("keys")), "n": _unpack(b.column("n"))}) for b in batches)
    keys, n = (total[c].to_numpy() for c in ("key", "n"))
    order = np.argsort(keys)
    return keys[order], n[order]


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The top nodes of one part of the tree, summed by the nodes above them."""
    keys, n = _part_counts(batches)
    part = Part(keys, n.astype(float), 2)
    zeros, ones, *_ = part.levels[-1]
    yield pa.RecordBatch.from_pydict({"node": _shorter(part.nodes), "zeros": zeros, "ones": ones, "below": part.log_weighted})


def _known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many training tokens one part of the words has, and how many distinct ones."""
    _, n = _part_counts(batches)
    yield pa.RecordBatch.from_pydict({"total": [int(n.sum())], "distinct": [int((n > 0).sum())]})


def _values(asked: DataFrame) -> DataFrame:
    """What each block asks for: the log10 probability of a run's last byte, and the count of a word."""
    # Above the parts lie one byte of context and none: 256 x 255 nodes at most, whatever the corpus.
    tops = asked.where("part >= 0").groupBy("part").applyInArrow(_tops, "node long, zeros double, ones double, below double")
    top = tops.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toPandas().sort_values("node")
    zeros, ones, below = (top[c].to_numpy() for c in ("zeros", "ones", "below"))
    log_weighted, share = weighted(zeros, ones, below)
    root, up = np.unique(_shorter(top["node"].to_numpy()), return_inverse=True)
    root_zeros, root_ones, root_below = (np.bincount(up, x, len(root)) for x in (zeros, ones, log_weighted))
    _, root_share = weighted(root_zeros, root_ones, root_below)
    mixed, rest = (root_share * (root_ones + 0.5) / (root_zeros + root_ones + 1))[up], (1 - root_share)[up]
    mixed, rest = mixed + rest * share * (ones + 0.5) / (zeros + ones + 1), rest * (1 - share)
    upper = asked.sparkSession.sparkContext.broadcast((top["node"].to_numpy(), mixed, rest))

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = []

        def kept() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = _unpack(batch.column("keys"))
                wanted.append((batch.column("block").to_numpy().copy(), np.append(0, np.cumsum(pa.compute.binary_length(batch.column("keys")).to_numpy() // 8)), own))
                yield batch

        keys, n = _part_counts(kept())
        found = n = n.astype(float)
        if keys[0] >= 0:
            part = Part(keys, n, 2)
            nodes, mixed, rest = upper.value
            at = np.searchsorted(nodes, _shorter(part.nodes))
            found = part.log10_costs(mixed[at], rest[at])
        for blocks, starts, own in wanted:
            yield pa.RecordBatch.from_arrays([pa.array(blocks), _pack(own, starts), _pack(found[np.searchsorted(keys, own)], starts)], ["block", "keys", "found"])

    return asked.groupBy("part").applyInArrow(values, "block int, keys binary, found binary")


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text by two models that learn from the rows where ``held_out`` is not true.

    ``score`` is that of the context tree, over the text's bytes and its end;
    ``bits_per_byte`` is its code length, the end counted as a byte.
    ``base_score`` is that of single words, runs of characters other than
    space and U+0009 to U+000D with A-Z read as a-z, each text followed by one
    end; a token seen c times has the probability (c + 1) / (N + V + 1) with N
    training tokens, V of them distinct. ``n_tokens`` counts the tokens,
    ``n_known`` those with c > 0, and ``train_tokens`` is N.

    A null text counts as empty and has the probability of an end alone.
    Every row is scored by itself, repeated ones too. Without training rows
    all bits are even. An empty table gives an empty result; other columns are
    not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)).cast("int"))
    asked = staged(rows.groupBy("block").applyInArrow(_asked, "block int, part int, keys binary, n binary"), "asked")
    known = asked.where("part < 0").groupBy("part").applyInArrow(_known, "total long, distinct long").agg(F.sum("total"), F.sum("distinct")).first()
    total, distinct = (x or 0 for x in known)

    def score(texts: pa.Table, values: pa.Table) -> pa.Table:
        value_of = Lookup(_unpack(values["keys"]), _unpack(values["found"], np.float64))
        n_tokens, n_known, base, score = [], [], [], []
        for _, part in chunks(texts["text"]):
            runs, real, starts = _runs(part)
            cost = np.zeros(len(runs))
            cost[real] = value_of(runs[real])
            score.append(np.add.reduceat(cost, starts))
            words, offsets = _words(part)
            # Each text's words, then its end.
            words = np.insert(words, offsets[1:], END_WORD)
            seen = value_of(words)
            first = offsets[:-1] + np.arange(len(part))
            n_tokens.append(np.diff(offsets) + 1)
            n_known.append(np.add.reduceat((seen > 0).astype(np.int64), first))
            base.append(np.add.reduceat(np.log10((seen + 1) / (total + distinct + 1)), first))
        pa.default_memory_pool().release_unused()
        if not score:
            return result.empty_table()
        score = np.concatenate(score)
        length = pa.compute.binary_length(texts["text"]).to_numpy() + 1
        columns = [texts["doc_id"], texts["held_out"], np.concatenate(n_tokens), np.concatenate(n_known), np.full(len(score), total), np.concatenate(base), score, -score * np.log2(10) / length]
        return pa.table(dict(zip(result.names, columns, strict=True)), result)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}
    result = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(", "))])
    return rows.groupBy("block").cogroup(_values(asked).groupBy("block")).applyInArrow(score, schema)
