"""Counts of greedy word pieces in one pass over a word, without building the pieces.

The vocabulary is a trie over bytes. Where a word leaves the trie, a failure
link leads to the place from which matching goes on, and says how many whole
pieces are passed on the way; so no byte is read twice.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A word: a run of letters, a single digit, or a run of other visible characters.
WORD = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")
# Word counts that a worker keeps, some 50 MB.
CACHED_WORDS = 500_000
END = 256


class PieceCounter(dict):
    """Maps a word to its number of pieces: the longest vocabulary entry at the front, then the same on the rest.

    ``pieces`` are byte strings with a flag for those that end a word. A word
    that cannot be cut up whole counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[tuple[bytes, bool]]):
        super().__init__()
        self.next: list[dict[int, int]] = [{}]
        is_piece = [False]
        for text, ends in pieces:
            at = 0
            for symbol in (*text, *[END] * ends):
                if symbol not in self.next[at]:
                    self.next[at][symbol] = len(self.next)
                    self.next.append({})
                    is_piece.append(False)
                at = self.next[at][symbol]
            is_piece[at] = at > 0
        # fail: where matching goes on once the pieces passed are taken off; -1 if the word cannot be cut up.
        self.fail, self.passed = [-1] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for symbol, at in self.next[parent].items():
                    below.append(at)
                    if is_piece[at]:
                        self.fail[at], self.passed[at] = 0, 1
                        continue
                    back, count = self.fail[parent], self.passed[parent]
                    while back >= 0 and symbol not in self.next[back]:
                        back, count = self.fail[back], count + self.passed[back]
                    if back >= 0:
                        self.fail[at], self.passed[at] = self.next[back][symbol], count
            level = below

    def __missing__(self, word: str) -> int:
        at = count = 0
        for symbol in (*word.encode(), END):
            while symbol not in self.next[at]:
                count += self.passed[at]
                at = self.fail[at]
                if at < 0:
                    break
            if at < 0:
                break
            at = self.next[at][symbol]
        while at > 0:
            count += self.passed[at]
            at = self.fail[at]
        count = count if at == 0 else 1
        if len(self) < CACHED_WORDS:
            self[word] = count
        return count


def vocabulary(tokenizer_json: str) -> Iterator[tuple[bytes, bool]]:
    """The pieces of a tokenizer file whose vocabulary spells bytes as letters and marks ends of words with ``</w>``."""
    described = json.loads(tokenizer_json)
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - {*letters}))}
    special = {x["content"] for x in described["added_tokens"]}
    for token in described["model"]["vocab"]:
        if token not in special:
            yield bytes(letters[c] for c in token.removesuffix("</w>")), token.endswith("</w>")


@lru_cache(1)
def _counter(file_name: str) -> PieceCounter:
    with open(SparkFiles.get(file_name), encoding="utf-8") as f:
        return PieceCounter(vocabulary(f.read()))


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` of each whole, lower-cased text; columns of these names are replaced.

    ``tokenizer`` is the path of a vocabulary file as ``vocabulary`` reads it;
    Spark sends it to the executors. A null text has no words.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    file_name = tokenizer.rstrip("/").rpartition("/")[2]

    @F.arrow_udf("struct<words:long,tokens:long>")
    def counts(texts: pa.Array) -> pa.Array:
        pieces = _counter(file_name).__getitem__
        words, tokens = [], []
        for text in texts:
            found = WORD.findall((text.as_py() or "").lower())
            words.append(len(found))
            tokens.append(sum(map(pieces, found)))
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["words", "tokens"])

    counted = docs.withColumn("_counts", counts(F.col(text_col)))
    return counted.withColumns({"n_words": F.col("_counts.words"), "n_tokens": F.col("_counts.tokens")}).drop("_counts")
