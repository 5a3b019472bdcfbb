"""Packing of tokenized documents into training sequences of one fixed length.

Documents are tokenized where they lie. Only their lengths travel to the
packing step, which places each where the squared counts of open sequences
per remaining gap grow least: that keeps gaps of every size in stock, so that
later documents fit exactly.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.llm.staging import staged

# Pieces packed together in one task; a group leaves at most a few sequences partly empty.
GROUP_PIECES = 50_000
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_bpe(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, read from the JSON file of a byte-level BPE.

    Special tokens that occur in a text become their ids, as in the tokenizer's own library.
    """
    described = json.loads(tokenizer_json)
    # The file spells bytes as printable letters: those that are printable stand for themselves, the others follow from U+0100.
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - {*letters}))}
    special = {x["content"]: x["id"] for x in described["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
    bpe = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        return bpe.encode_to_numpy(text, allowed_special="all" if any(x in text for x in special) else set(), disallowed_special=())

    return encode


@lru_cache(1)
def _encoder(file_name: str) -> Callable[[str], np.ndarray]:
    with open(SparkFiles.get(file_name), encoding="utf-8") as f:
        return byte_level_bpe(f.read())


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """The pieces of at most ``capacity`` tokens that each document makes: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``.

    ``tokenizer`` is the path of a byte-level BPE's JSON file; Spark sends it
    to the executors. A document's tokens are those of its text, then
    ``end_id``; a null text counts as empty. Only longer documents are cut:
    the first piece takes what full ones leave over.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer)
    file_name = tokenizer.rstrip("/").rpartition("/")[2]
    end = np.uint32(end_id)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(file_name)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), end).astype("<u4").tobytes()
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), ids[4 * a : 4 * b] if with_ids else None) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            out = [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=False)]
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(columns[3])]).astype(np.int32)
                out.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(columns[5]), "<u4").astype(np.int32)))
            yield pa.RecordBatch.from_arrays(out, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [x.split()[0] for x in schema.split(", ")]
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pieces, schema)


def with_token_counts(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``: the tokens that each text takes up in training sequences, its end token too; a column of this name is replaced."""
    docs.sparkSession.sparkContext.addFile(tokenizer)
    file_name = tokenizer.rstrip("/").rpartition("/")[2]

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = _encoder(file_name)
        return pa.array([len(encode(text.as_py() or "")) + 1 for text in texts], pa.int64())

    return docs.withColumn("n_tokens", count(F.col(text_col)))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place in it of each length, one after another as given.

    Each goes where the sum over all gaps of the squared number of open bins
    with that gap becomes smallest. A full bin is closed, and a new one opened
    only where none has room.
    """
    stock = np.zeros(capacity + 1, np.int64)
    stock[0] = -1  # a closed bin costs nothing: 2 * -1 + 1 + 1
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    chosen, place, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    never = np.iinfo(np.int64).max
    for i, n in enumerate(lengths.tolist()):
        left = stock[: capacity - n + 1]
        growth = np.where(stock[n:] > 0, 2 * (left - stock[n:]) + 2, never)
        best = int(np.argmin(growth))
        if growth[best] < never:
            gap = best + n
            bin_ = bins[gap].pop()
            stock[gap] -= 1
        else:
            gap, bin_ = capacity, made
            made += 1
        chosen[i], place[i] = bin_, capacity - gap
        if gap > n:
            stock[gap - n] += 1
            bins[gap - n].append(bin_)
    return chosen, place


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its sequence and its place there, gapless from 0.

    Reads the column ``length`` (1 to ``capacity``). Pieces are dealt at random
    into groups of about ``GROUP_PIECES``, which are packed independently, the
    long pieces first. Wide columns are better left out and joined later.
    """
    n = pieces.count()
    groups = max(1, round(n / GROUP_PIECES))
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    dealt = pieces.select(*names, F.pmod(F.xxhash64(*names), F.lit(groups)).alias("_group"))
    schema = dealt.select(*names, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def packed(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("length", ascending=False, kind="stable")
        bins, places = sum_of_squares(part["length"].to_numpy(), capacity)
        return part.assign(sequence_id=part["_group"] * 2**32 + bins, offset=places).drop(columns="_group")

    return dealt.groupBy("_group").applyInPandas(packed, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Repeated rows are packed as often as they occur. An empty table gives an
    empty result. See ``token_pieces`` and ``pack``.
    """
    return pack(staged(token_pieces(docs, tokenizer, capacity, end_id, with_ids=False), "pieces"), capacity)


def training_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids``: the packed pieces' token ids joined up; needs the column ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
