"""Document fingerprints by locally consistent parsing.

A text is cut into phrases, the phrases into longer phrases, and so on. Where
to cut is decided by deterministic coin tossing, from a few neighbouring
symbols only, and a phrase is named by a hash of what it holds. So equal
passages get the same phrases but for a few at their edges, wherever they
stand. A fingerprint keeps the smallest names as a sample of all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from bursar.llm.words import chunks, mixed, stretch_hashes, text_bytes

# Names in a fingerprint, at most; each takes 8 characters.
KEPT_NAMES = 64
# Phrases of the first level hold about three bytes, those of the second about ten: the first that tell texts apart.
FIRST_LEVEL = 2

_SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64))


def _tossed(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Small labels, never equal side by side: the lowest bit in which a symbol differs from the one before, and its value there."""
    for _ in range(3):
        one = x.dtype.type(1)
        low = np.empty_like(x)
        low[1:] = x[1:] ^ x[:-1]
        low[first] = one
        low &= ~low + one
        x = np.bitwise_count(low - one) * np.uint8(2) + ((x & low) != 0)
    return x


def next_level(x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of symbols ``x``, and where each text begins among them; ``first`` says where it does in ``x``."""
    is_first = np.zeros(len(x), bool)
    is_first[first] = True
    # A run of one symbol is one phrase, whose name holds its length.
    new = is_first.copy()
    new[1:] |= x[1:] != x[:-1]
    if x.dtype == np.uint8:
        x = _SYMBOLS[x]
    if not new.all():
        starts = np.flatnonzero(new)
        lengths = np.diff(starts, append=len(x))
        is_first = is_first[starts]
        x = np.where(lengths > 1, mixed(x[starts] ^ lengths.astype(np.uint64)), x[starts])
    labels = _tossed(x, np.flatnonzero(is_first))
    cut = is_first.copy()
    cut[1:-1] |= (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:]) & ~is_first[2:]
    starts = np.flatnonzero(cut)
    return stretch_hashes(x, starts, np.append(starts[1:], len(x))), np.flatnonzero(is_first[starts])


def parse(texts: pa.Array) -> list[np.ndarray]:
    """The phrase names of each text, from ``FIRST_LEVEL`` up to the one phrase that is the whole text; names can repeat."""
    data, offsets = text_bytes(texts)
    found: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
    rows = np.flatnonzero(np.diff(offsets))
    x, first, level = data, offsets[:-1][rows], 0
    while len(rows):
        x, first = next_level(x, first)
        level += 1
        if level < FIRST_LEVEL:
            continue
        ends = np.append(first[1:], len(x))
        for row, a, b in zip(rows, first, ends, strict=True):
            found[row].append(x[a:b])
        more = ends - first > 1  # a text that is one phrase is done
        if not more.all():
            x, rows, sizes = x[np.repeat(more, ends - first)], rows[more], (ends - first)[more]
            first = np.cumsum(sizes) - sizes
    return [np.concatenate(x) if x else np.zeros(0, np.uint64) for x in found]


def _smallest(names: np.ndarray) -> np.ndarray:
    """The smallest distinct names, cut to 32 bits."""
    names = np.sort((names >> np.uint64(32)).astype(np.uint32))
    return names[np.append(True, names[1:] != names[:-1])][:KEPT_NAMES] if len(names) else names


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The smallest phrase names of each whole text, as hex digits; an empty or null text has an empty fingerprint."""
    out = []
    for _, part in chunks(texts):
        for names in parse(part):
            out.append(_smallest(names).astype(">u4").tobytes().hex())
    return pa.array(out, pa.string())


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """The share of phrases that two texts have in common, 0 to 1, estimated from their fingerprints.

    It is exact for texts of few phrases, and 1 for two empty ones; a null
    fingerprint counts as empty.
    """

    def share(a: str | None, b: str | None) -> float:
        x, y = (np.frombuffer(bytes.fromhex(v or ""), ">u4") for v in (a, b))
        both = np.union1d(x, y)[:KEPT_NAMES]
        return 1.0 if not len(both) else float(np.isin(both, np.intersect1d(x, y)).mean())

    return pa.array([share(a, b) for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.float64())


def fingerprint_likeness(left: Column, right: Column) -> Column:
    """``likeness``, without looking into equal fingerprints."""
    return F.when(left == right, F.lit(1.0)).otherwise(likeness(left, right))
