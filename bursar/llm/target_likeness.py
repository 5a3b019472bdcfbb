"""Quality rules for documents: repetition rules, then how much likelier a text's n-grams are in trusted text than in the corpus.

Words and pairs of words are hashed into a fixed number of cells. Their
frequencies in trusted documents and in the whole corpus give each cell a
log-likelihood ratio, and a document scores the mean over its n-grams. All of
it is built from Spark's own functions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.llm.staging import small_side

# With too few cells each holds common and rare n-grams alike, and all ratios come close to 0.
CELLS = 1 << 18
# A document stays whose mean log-likelihood ratio is at least this.
THRESHOLD = -0.08
# Occurrences that a cell is taken to have had beforehand, as many as expected: rare n-grams then say little.
PRIOR = 5
# Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
# The columns that hash_words adds.
HASHED = ("_words", "_pairs", "_chars")


def words_of(text: Column) -> Column:
    """The words of a text, runs of characters other than space and U+0009 to U+000D; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def hash_words(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with ``_words`` and ``_pairs``, the hash of each word and of each pair of neighbouring words, and ``_chars``, the characters in words."""
    docs = docs.withColumn("_found", words_of(F.col(text_col)))
    docs = docs.withColumn("_words", F.transform("_found", lambda w: F.xxhash64(w))).withColumn("_chars", F.char_length(F.array_join("_found", ""))).drop("_found")
    following = F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1)))
    return docs.withColumn("_pairs", F.transform(following, lambda h, i: F.xxhash64(F.get("_words", i), h)))


def text_statistics(docs: DataFrame, text_col: str = "text", hashed: bool = False) -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``; columns of these names are replaced.

    ``word_chars`` counts the characters in words. ``n_dup_lines`` counts the
    lines that hold a word and equal an earlier line. ``n_repeat_words`` counts
    the words in windows of five words that occur twice or more in the text,
    the first time included. A null text counts as empty. ``hashed`` says that
    ``docs`` has the columns of ``hash_words``, which then stay.
    """
    if not hashed:
        return text_statistics(hash_words(docs, text_col), text_col, hashed=True).drop(*HASHED)
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumn("_lines", lines)
    n = F.size("_words")
    # Five words are two pairs and a word.
    windows = F.transform(F.slice("_pairs", 1, F.greatest(n - 4, F.lit(0))), lambda p, i: F.xxhash64(p, F.get("_pairs", i + 2), F.get("_words", i + 4)))
    docs = docs.withColumn("_windows", windows)

    # Sorted by hash and place, a repeated window has an equal neighbour; each covers five words or up to the next one.
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    same = lambda x, k: F.coalesce(F.get("_placed", k)["h"] == x["h"], F.lit(False))
    repeated = F.sort_array(F.transform(F.filter("_placed", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
    docs = docs.withColumn("_repeated", repeated)
    covered = F.aggregate(F.transform("_repeated", lambda i, k: F.least(F.lit(5), F.coalesce(F.get("_repeated", k + 1) - i, F.lit(5)))), F.lit(0), lambda a, x: a + x)
    counts = {
        "n_words": n,
        "word_chars": F.col("_chars"),
        "n_symbols": F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    return docs.withColumns({k: v.cast("long") for k, v in counts.items()}).drop("_lines", "_windows", "_placed", "_repeated")


def ngram_cells(docs: DataFrame, text_col: str, hashed: bool = False) -> DataFrame:
    """``docs`` with ``_cells``: the cell of each word and of each pair of neighbouring words; ``hashed`` as for ``text_statistics``."""
    if not hashed:
        return ngram_cells(hash_words(docs, text_col), text_col, hashed=True).drop(*HASHED)
    return docs.withColumn("_cells", F.transform(F.concat("_words", "_pairs"), lambda h: F.pmod(h, F.lit(CELLS)).cast("int")))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """The log-likelihood ratio of each cell, from the texts of all ``docs`` and of those whose id is in ``trusted``."""
    ids = trusted.select(F.col(id_col)).distinct().withColumn("_trusted", F.lit(1))
    marked = docs.select(id_col, text_col).join(small_side(ids), id_col, "left")
    # The outer form, as Spark would work out the cells a second time to leave out empty texts before explode().
    cells = ngram_cells(marked, text_col).select("_trusted", F.explode_outer("_cells").alias("cell")).where("cell is not null")
    counts = cells.groupBy("cell").agg(F.count("*").alias("n"), F.count("_trusted").alias("t"))
    cell, n, t = (column.to_numpy() for column in counts.toArrow().columns)
    ratios = np.zeros(CELLS)
    if t.sum():
        ratios[cell] = np.log((t + PRIOR) / (n * (t.sum() / n.sum()) + PRIOR))
    return ratios


def likeness_score(docs: DataFrame, ratios: np.ndarray, text_col: str = "text", hashed: bool = False) -> DataFrame:
    """``docs`` with ``likeness``: the mean ratio over a text's n-grams, 0 for a text without words; ``hashed`` as for ``text_statistics``."""
    # As a subquery, the table reaches each task once and is copied into no row: each column is named once, so Spark joins up the steps.
    known = docs.sparkSession.createDataFrame(pa.table({"ratios": [ratios]})).scalar()
    both = F.array(F.struct(F.col("_ratios").alias("ratios"), F.col("_cells").alias("cells")))
    total = lambda x: F.aggregate(x["cells"], F.lit(0.0), lambda a, c: a + F.get(x["ratios"], c))
    mean = F.transform(both, lambda x: total(x) / F.greatest(F.size(x["cells"]), F.lit(1)))[0]
    return ngram_cells(docs, text_col, hashed).withColumn("_ratios", known).withColumn("likeness", mean).drop("_cells", "_ratios")


def judge_documents(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the columns of ``text_statistics``, ``base_failed``, ``likeness`` and ``kept``.

    ``trusted`` names documents of good quality by their id. A text fails the
    base rules with fewer than ``LEAST_WORDS`` words, or with more than
    ``MOST_REPEATED_PERCENT`` percent of them in repeated windows. It is kept
    if it passes them and its likeness reaches ``threshold``. Without trusted
    documents only the base rules decide.
    """
    ratios = likelihood_ratios(docs, trusted, id_col, text_col)
    counted = text_statistics(hash_words(docs, text_col), text_col, hashed=True)
    judged = likeness_score(counted, ratios, text_col, hashed=True).drop(*HASHED)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= threshold))
