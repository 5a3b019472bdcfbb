"""The corpus operators applied to a folder of text tables: ``documents``, ``pages`` and ``labels`` as Parquet.

Each function takes the session and the folder and returns one row for each
document, page or piece, with whole tables as input. Texts stay in the
tables; the results carry ids, figures and checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.llm import context_tree, fingerprints, language_id, mixing, ngram_join, packing, quality_model, sharding, target_likeness, token_alignment, token_counts, url_rules
from bursar.llm.neighbours import with_next_row
from bursar.llm.staging import small_side, staged

URL_RULES = [
    url_rules.Rule("com", "/", "allow"),
    url_rules.Rule("example.com", "/en/", "block"),
    url_rules.Rule("www.example.com", "/en/", "allow"),
    url_rules.Rule("net", "/es/", "block"),
    url_rules.Rule("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, from which models learn nothing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint beside that of a text whose second half is exchanged for the next document's beginning."""
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next_row(docs.withColumn("fingerprint", fingerprints.fingerprint("text")), "doc_id", ["text", "fingerprint"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
    docs = docs.withColumns({"edited_sha256": F.sha2(F.col("edited").cast("binary"), 256), "edited_fingerprint": fingerprints.fingerprint("edited")})
    return docs.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        fingerprints.fingerprint_likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.fingerprint_likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host, path, rule and verdict; beyond the rules, URLs like those of low-quality documents are blocked.

    The last number in a page's path is the id of the document made from it.
    """
    pages = _table(spark, folder, "pages")
    number = F.regexp_extract(url_rules.host_and_path(F.col("url"))[1], r"([0-9]{1,18})[^0-9]*$", 1)
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = pages.select("url", number.try_cast("bigint").alias("doc_id"))
    labelled = labelled.join(labels, "doc_id").select("url", (F.col("quality") == 0).alias("label"))
    judged = url_rules.judge_urls(pages.select("page_id", "url"), URL_RULES, url_rules.mine_rules(labelled))
    return judged.select("page_id", "host", "path", "rule", "verdict", "confidence")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of words and of greedy word pieces of each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, _tokenizer("word_bpe_49k.json")).select("doc_id", "n_words", "n_tokens")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture: each document as often as its source's weight asks for, twice at most, and its place in the stream."""
    docs = packing.with_token_counts(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json")).select("doc_id", "source", "n_tokens")
    return mixing.mix_sources(staged(docs, "tokens"), most_repeats=2, tokens=F.col("n_tokens"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A random order of all documents in 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(docs, 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs, linked over any number of steps."""
    return ngram_join.link_documents(_table(spark, folder, "documents"), k=3, similarity=(90, 100))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned from the labels of three quarters of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    model = quality_model.train_quality_model(docs.join(small_side(labels), "doc_id"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_model.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 1024."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), 1024, 2)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text statistics and whether it is kept; documents labelled as good are the trusted ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    trusted = _table(spark, folder, "labels").where("quality = 1").select("doc_id")
    judged = target_likeness.judge_documents(docs, trusted)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    dictionaries = language_id.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability by a byte model and by a word model, learned from six sevenths of the documents."""
    unseen = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return context_tree.score_texts(_table(spark, folder, "documents"), unseen)


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut each document, and how common the id pairs are that they link."""
    return token_alignment.align_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"), _tokenizer("piece_bpe_32k.model"))
