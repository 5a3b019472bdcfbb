"""Aligned tokens against a plain version that walks over bytes and counts with dictionaries.

All texts are invented for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest

from bursar.llm import token_alignment


def texts():
    draw = random.Random(5)
    words = ["river", "stones", "Unbelievable", "été", "of", "東京", "naïve", "\U0001f600", "<|endoftext|>", "<s>", "\t", "  ", "1234567"]
    made = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 25))) for _ in range(30)]
    return [*made, made[0], None, "", " ", "\n\n", "a", "▁", "a▁b", "\x00", "é" * 700, "ab" * 3000, "the cat " * 2000]


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


def brute_force(texts):
    known = token_alignment.Tokenizers(*files())
    spelled = [x.to_pylist() for x in known.bytes]
    linked, groups = [], []
    for text in texts:
        both = [known.bpe.encode_ordinary(" " + text), known.pieces.encode(text)] if text else [[], []]
        if any(b"".join(names[i] for i in ids) != f" {text}".encode() for ids, names in zip(both, spelled, strict=True)):
            both = [[], []]
        ends = []
        for ids, names in zip(both, spelled, strict=True):
            at, found = 0, []
            for i in ids:
                at += len(names[i])
                found.append(at)
            ends.append(found)
        cuts = sorted({*ends[0]} & {*ends[1]})
        own = [[[i for i, e in zip(ids, end, strict=True) if start < e <= cut] for ids, end in zip(both, ends, strict=True)] for start, cut in zip([0, *cuts], cuts, strict=False)]
        groups.append((len(both[0]), len(both[1]), own))
        linked.append(Counter((a, b) for x, y in own for a in x for b in y))
    counts = Counter(pair for found in linked for pair in found)
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    for (n_a, n_b, own), found in zip(groups, linked, strict=True):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
        best = sum(n for pair, n in found.items() if counts[pair] == highest[pair[0]])
        total = sum(n * counts[pair] for pair, n in found.items())
        yield n_a, n_b, len(own), found.total(), best, total, hashlib.sha256(written.encode()).hexdigest() if own else ""


@pytest.mark.parametrize("block_bytes", [1, 2000, token_alignment.BLOCK_BYTES])
def test_alignment_equals_the_plain_version(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    rows = [(i, text, 7, "clash") for i, text in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block long, pairs string").repartition(3)
    found = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *files()).collect()}
    assert found == dict(enumerate(brute_force(texts())))


def test_no_rows_no_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "two rows"), (None, "two rows"), (3, None)], "doc_id long, text string")
    assert token_alignment.align_tokens(docs.where("false"), *files()).collect() == []
    assert token_alignment.align_tokens(docs.where("text is null"), *files()).collect() == [(3, 0, 0, 0, 0, 0, 0, "")]
    same = [r for r in token_alignment.align_tokens(docs, *files()).collect() if r["doc_id"] is None]
    assert len(same) == 2 and same[0] == same[1]
    assert same[0]["count_sum"] == 2 * same[0]["n_links"] > 0


def test_a_block_aligned_in_steps_keeps_its_links():
    known = token_alignment.Tokenizers(*files())
    block = pa.array(["a", "the river " * 60_000, "", "of stones " * 60_000, "été", "two rows"])
    for stepwise, at_once in zip(token_alignment._align_block(block, known), token_alignment.align_texts(block, known), strict=True):
        assert stepwise.to_pylist() == at_once.to_pylist()
