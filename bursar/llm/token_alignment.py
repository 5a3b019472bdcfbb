"""How the tokens of two tokenizers correspond, group by group and over the whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same
byte, a group ends, and every token of one side is linked with every token of
the other inside it. How many documents link a pair of ids tells likely
partners from chance ones.

All steps inside a task are Arrow and numpy operations on flat token columns.
Spark merges the counts that blocks of documents send, and hands each block
back only those of its own pairs.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.llm.packing import PATTERN
from bursar.llm.staging import staged
from bursar.llm.words import chunks

# Texts of about so many bytes are aligned together and share one list of pairs.
BLOCK_BYTES = 4 << 20
ID = (1 << 32) - 1


class Tokenizers:
    """A byte-level BPE read from its ranks and a SentencePiece model, with the bytes that each id stands for."""

    def __init__(self, ranks_file: str, pieces_file: str):
        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.bpe = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        found = {rank: token for token, rank in ranks.items()}
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes = (
            pa.array([found.get(i, b"") for i in range(max(found) + 1)], pa.binary()),
            pa.array([bytes([int(x[3:5], 16)]) if self.pieces.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)], pa.binary()),
        )
        self.numerals = tuple(pa.array(map(str, range(len(x)))) for x in self.bytes)

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """The ids of each text behind a space, as two lists; strings of special tokens are plain text."""
        first = [self.bpe.encode_to_numpy(" " + text, disallowed_special=()) if text else np.zeros(0, np.uint32) for text in texts]
        flat = np.concatenate([np.zeros(0, np.uint32), *first]).astype(np.int32)
        return pa.ListArray.from_arrays(_offsets(pa.array(map(len, first), pa.int32())), flat), pa.array(self.pieces.encode(texts, num_threads=1), pa.list_(pa.int32()))


@lru_cache(1)
def _tokenizers(ranks_name: str, pieces_name: str) -> Tokenizers:
    return Tokenizers(SparkFiles.get(ranks_name), SparkFiles.get(pieces_name))


def _offsets(counts: pa.Array) -> pa.Array:
    """Where each of several neighbouring stretches starts, and the last one's end."""
    return pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(counts).cast(pa.int32())])


def _spelled(ids: pa.ListArray, spelling: pa.Array) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pc.take(spelling, ids.values)), b"")


def _ends(ids: pa.ListArray, spelling: pa.Array) -> np.ndarray:
    """Of each token, in order, its document (from bit 32 up) and the byte where it ends."""
    flat, doc = pc.list_flatten(ids), pc.list_parent_indices(ids).to_numpy().astype(np.int64)
    reached = np.cumsum(pc.take(pc.binary_length(spelling), flat).to_numpy(), dtype=np.int64)
    before = np.concatenate([[0], reached])[ids.offsets.to_numpy()[:-1]]  # the bytes of earlier documents
    return (doc << 32) + reached - before[doc]


def _linked(first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray], doc: np.ndarray) -> pa.Table:
    """The pairs of ids in the same group, summed by document.

    Each side has its distinct ids by group (the group from bit 32 up), in
    order, and how often each occurs; ``doc`` is the document of each group.
    """
    (ids, times), (partners, partner_times) = first, second
    starts = np.searchsorted(partners >> 32, np.arange(len(doc) + 1))
    group = ids >> 32
    width = np.diff(starts)[group]
    left = np.repeat(np.arange(len(ids)), width)
    right = np.arange(len(left)) + np.repeat(starts[group] - np.cumsum(width) + width, width)
    pair = (ids[left] & ID) << 32 | partners[right] & ID
    owner = doc[group[left]]
    order = np.lexsort((pair, owner))
    pair, owner = pair[order], owner[order]
    new = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    sums = np.add.reduceat((times[left] * partner_times[right])[order], new) if len(new) else new
    return pa.table({"doc": owner[new], "pair": pair[new], "times": sums})


def align_texts(texts: pa.Array, tokenizers: Tokenizers) -> tuple[pa.Table, pa.Table]:
    """Of each text the figures and the hashed list of its groups; and one row for each pair of ids that a text links.

    The second table has the columns ``doc`` (place of the text), ``pair`` and
    ``times``, in the order of the first two.
    """
    first, second = tokenizers.encode(texts.to_pylist())
    plain = pc.binary_join_element_wise(pa.scalar(b" "), texts.cast(pa.binary()), pa.scalar(b""))
    same = pc.and_(pc.equal(_spelled(first, tokenizers.bytes[0]), plain), pc.equal(_spelled(second, tokenizers.bytes[1]), plain))
    place = pc.indices_nonzero(pc.and_(same, pc.greater(pc.binary_length(texts), 0)))
    first, second = first.take(place), second.take(place)

    # A group ends where both sides have a token's end; each document's last byte is such a place.
    ends, others = (_ends(ids, spelling) for ids, spelling in zip((first, second), tokenizers.bytes, strict=True))
    at = np.searchsorted(others, ends)
    common = np.flatnonzero(others.take(at, mode="clip") == ends) if len(ends) else at
    doc = place.to_numpy()[ends[common] >> 32].astype(np.int64)
    sides, spelled = [], []
    for ids, last, numerals in ((first, common, tokenizers.numerals[0]), (second, at[common], tokenizers.numerals[1])):
        cuts, flat = np.concatenate([[0], last + 1]), ids.flatten()
        spelled.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pc.take(numerals, flat)), ","))
        # Repeated ids of a group count once here, so that a long group without a common end stays small.
        sides.append(np.unique(np.repeat(np.arange(len(last)) << 32, np.diff(cuts)) | flat.to_numpy(), return_counts=True))
    links = _linked(*sides, doc)

    groups = pc.value_counts(pa.array(doc))  # in the order of the documents
    written = pc.binary_join(pa.ListArray.from_arrays(_offsets(groups.field("counts")), pc.binary_join_element_wise(*spelled, "|")), ";")
    digests = pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in written], pa.string())
    found = pa.table({"n_a": pc.list_value_length(first), "n_b": pc.list_value_length(second), "n_groups": groups.field("counts"), "groups_sha256": digests})
    row = pc.index_in(pa.array(np.arange(len(texts), dtype=np.uint64)), value_set=place.cast(pa.uint64()))
    return found.take(row), links


def _align_block(texts: pa.Array, tokenizers: Tokenizers) -> tuple[pa.Table, pa.Table]:
    """``align_texts`` in smaller steps, since each byte takes some hundred while its tokens are matched."""
    found, links = [], []
    for at, some in chunks(texts):
        figures, pairs = align_texts(some, tokenizers)
        found.append(figures)
        links.append(pairs.set_column(0, "doc", pc.add(pairs["doc"], at)))
    return pa.concat_tables(found).combine_chunks(), pa.concat_tables(links).combine_chunks()


def _aligned(docs: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """A row per document with its figures and pairs, and a row per block, without figures, with the number of documents of each pair."""
    for path in (ranks_file, pieces_file):
        docs.sparkSession.sparkContext.addFile(path)
    names = [path.rstrip("/").rpartition("/")[2] for path in (ranks_file, pieces_file)]
    schema = "block long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>"
    lists = pa.list_(pa.int64())
    result = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups")], ("groups_sha256", pa.string()), ("pairs", lists), ("times", lists)])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*names)
        for batch in batches:
            for at, texts in chunks(batch.column("text"), BLOCK_BYTES):
                block = uuid.uuid4().int >> 65
                found, links = _align_block(texts, tokenizers)
                pa.default_memory_pool().release_unused()  # the worker process lives on
                own = np.bincount(links["doc"].to_numpy(), minlength=len(texts))
                offsets = _offsets(pa.array(own))
                counted = links.group_by("pair", use_threads=False).aggregate([([], "count_all")])
                one = pa.array([0, len(counted)], pa.int32())
                rows = {"block": np.full(len(texts), block), "doc_id": batch.column("doc_id").slice(at, len(texts)), "groups_sha256": found["groups_sha256"].fill_null("").combine_chunks()}
                rows |= {c: found[c].cast(pa.int64()).fill_null(0).combine_chunks() for c in ("n_a", "n_b", "n_groups")}
                rows |= {"pairs": pa.ListArray.from_arrays(offsets, links["pair"].combine_chunks()), "times": pa.ListArray.from_arrays(offsets, links["times"].combine_chunks())}
                yield pa.RecordBatch.from_pydict(rows, result)
                total = {"block": [block], "pairs": pa.ListArray.from_arrays(one, counted["pair"].combine_chunks()), "times": pa.ListArray.from_arrays(one, counted["count_all"].combine_chunks())}
                yield pa.RecordBatch.from_pydict({c: total.get(c, [None]) for c in result.names}, result)

    return docs.mapInArrow(align, schema)


def align_tokens(docs: DataFrame, ranks_file: str, pieces_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Of each document, how its tokens by two tokenizers match, and how common the links are in the whole corpus.

    ``ranks_file`` holds a byte-level BPE as base64 ranks (A), ``pieces_file``
    a SentencePiece model (B); Spark sends both to the executors. Each text
    is read behind a space. ``n_a`` and ``n_b`` count its tokens, ``n_groups``
    the stretches between bytes where tokens of both end, and ``n_links`` the
    pairs of an A and a B token within one stretch. ``groups_sha256`` hashes
    the stretches, written as ``a1,a2|b1;a3|b2,b3``.

    A pair of ids counts once for each document that links it: ``count_sum``
    adds up the counts of the document's links, and ``n_best`` is the number of
    links whose count no other partner of their A id exceeds.

    A text that is null, empty or changed by a tokenizer has no tokens: its
    figures are 0 and ``groups_sha256`` is empty. Each row counts as a document,
    repeated ones too. An empty table gives an empty result; other columns are
    not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    aligned = staged(_aligned(docs, ranks_file, pieces_file), "aligned")
    asked = aligned.where("n_a is null").select("block", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("block", "x.pairs", "x.times").toDF("block", "pair", "n")
    counts = staged(asked.groupBy("pair").agg(F.sum("n").alias("count")), "counts")
    a_id = F.shiftright("pair", 32)
    highest = counts.groupBy(a_id.alias("a")).agg(F.max("count").alias("highest"))  # no more rows than A has ids
    counts = counts.withColumn("a", a_id).join(F.broadcast(highest), "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = asked.select("block", "pair").join(counts, "pair").select("block", "pair", "count", "best")

    def summed(rows: pa.Table, known: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        pairs, times = (pc.list_flatten(rows[c]) for c in ("pairs", "times"))
        at = pc.index_in(pairs, value_set=known["pair"])
        links = pa.table({"row": pc.list_parent_indices(rows["pairs"]), "n_links": times, "n_best": pc.multiply(times, pc.take(known["best"], at).cast(pa.int64())), "count_sum": pc.multiply(times, pc.take(known["count"], at))})
        sums = links.group_by("row", use_threads=False).aggregate([(c, "sum") for c in links.column_names[1:]])
        at = pc.index_in(pa.array(np.arange(len(rows))), value_set=sums["row"].cast(pa.int64()))
        for c in links.column_names[1:]:
            rows = rows.append_column(c, pc.fill_null(pc.take(sums[f"{c}_sum"], at), 0))
        del pairs, times, at, links, sums
        pa.default_memory_pool().release_unused()
        return rows.select(names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    schema = ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in names)
    return aligned.where("n_a is not null").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(summed, schema)
