"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it left, and
the folder of tables; its result is written and read again before the next
one. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.llm.language_id import identify_languages, learn_languages
from bursar.llm.mixing import mix_sources
from bursar.llm.ngram_join import one_of_each_group
from bursar.llm.packing import pack_documents, with_token_counts
from bursar.llm.quality_model import quality_score, train_quality_model
from bursar.llm.staging import small_side, staged

# A document goes if the quality model thinks it this unlikely to be good.
LEAST_QUALITY = 0.5


def tokenizer() -> str:
    """The vocabulary file of the training sequences."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear."""
    return identify_languages(docs, learn_languages(docs)).where("lang_accepted").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model learned from the quality labels takes for good ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = train_quality_model(docs.select("doc_id", "text").join(small_side(labels), "doc_id"))
    return docs.where(quality_score(F.col("text"), model) >= LEAST_QUALITY)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies."""
    return one_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, and those of small sources up to twice."""
    return mix_sources(with_token_counts(docs, tokenizer()), most_repeats=2, tokens=F.col("n_tokens")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences."""
    return pack_documents(docs, tokenizer())


STAGES = [
    ("known_language", known_language),
    ("good_quality", good_quality),
    ("without_copies", without_copies),
    ("mixed_sources", mixed_sources),
    ("packed", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
