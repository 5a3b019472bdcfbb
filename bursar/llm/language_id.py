"""Language identification by compression: a text belongs to the language whose sample helps most to compress it."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The sample of a language: so many documents, and so many characters from the middle of each.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARACTERS = 250
# The characters of all samples together: with many languages, each sample has fewer documents.
MOST_CHARACTERS = 20_000_000
# By how many bytes the second-best language has to compress worse, as a share of the best one's size.
NARROW_MARGIN = 0.01
# Texts are compressed in blocks of so many bytes, each with the whole dictionary, lest a long text serve as its own sample.
BLOCK_BYTES = 1000
# Shorter texts are compressed behind the first part of a sample instead: their few letters then cost what they cost in that language.
SHORT_BYTES = 150
LEAD_BYTES = 10_000
UNKNOWN = "und"


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """A raw-content dictionary for each language of ``docs``, from a bounded sample of its texts, one at least.

    Rows without text or language teach nothing. The sample is drawn by a hash
    of the id, so the same documents give the same dictionaries.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    share = MOST_CHARACTERS // max(rows.select("lang").distinct().count(), 1)
    most = max(1, min(SAMPLE_DOCUMENTS, share // SAMPLE_CHARACTERS))
    excerpt = F.expr(f"substring(text, greatest(1, int((char_length(text) - {SAMPLE_CHARACTERS}) / 2)), {SAMPLE_CHARACTERS})")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "text"))
    sample = rows.select("lang", "id", excerpt.alias("text")).withColumn("turn", turn).where(F.col("turn") <= most)
    parts: dict[str, list[str]] = {}
    for r in sample.orderBy("lang", "turn").select("lang", "text").collect():
        parts.setdefault(r["lang"], []).append(r["text"])
    return {lang: " ".join(texts).lower().encode() for lang, texts in parts.items()}


def _sizes(dictionaries: list[bytes]) -> Callable[[bytes], list[int]]:
    made = []
    plain = zstandard.ZstdCompressor(level=3).compress
    leads = [(raw[:LEAD_BYTES] + b" ", len(plain(raw[:LEAD_BYTES]))) for raw in dictionaries]
    for raw in dictionaries:
        known = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        # Short matches count: they are the syllables and endings of the language.
        settings = zstandard.ZstdCompressionParameters.from_level(3, source_size=4 * BLOCK_BYTES, dict_size=len(raw), min_match=4, strategy=zstandard.STRATEGY_GREEDY)
        known.precompute_compress(compression_params=settings)
        made.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=known).compress)

    def sizes(text: bytes) -> list[int]:
        if len(text) < SHORT_BYTES:
            return [len(plain(lead + text)) - alone for lead, alone in leads]
        blocks = [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
        return [sum(map(len, map(compress, blocks))) for compress in made]

    return sizes


def language_of(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1: how clearly it leads) and ``accepted`` (false if the lead is too narrow).

    ``lang`` is ``und``, with score 0 and not accepted, for a null text, a
    text without a letter, or if no language was learned. Of equally good
    languages the first in alphabetical order is named, and not accepted.
    """
    langs = sorted(dictionaries)
    kind = "struct<lang:string,score:double,accepted:boolean>"
    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted")).cast(kind)
    if not langs:
        return none
    raw = [dictionaries[x] for x in langs]
    made: list[Callable[[bytes], list[int]]] = []

    @F.arrow_udf(kind)
    def classify(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(_sizes(raw))
        sizes = np.array([made[0]((x.as_py() or "").lower().encode()) for x in texts], float).reshape(-1, len(langs))
        best = sizes.argmin(axis=1)
        least = sizes.min(axis=1)
        others = np.sort(sizes, axis=1)[:, 1] if len(langs) > 1 else 2 * least
        share = np.exp2((least[:, None] - sizes) / 2).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(np.array(langs, object)[best], pa.string()), pa.array(1 / share), pa.array(others - least > NARROW_MARGIN * least)], ["lang", "score", "accepted"]
        )

    return F.when(text.rlike(r"\p{L}"), classify(text)).otherwise(none)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_accepted``; columns of these names are replaced. See ``language_of``."""
    found = docs.withColumn("_language", language_of(F.col(text_col), dictionaries))
    return found.withColumns({"lang_pred": F.col("_language.lang"), "lang_score": F.col("_language.score"), "lang_accepted": F.col("_language.accepted")}).drop("_language")
