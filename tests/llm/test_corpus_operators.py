"""The corpus operators against plain versions of the same rules, on small tables with odd rows.

All texts are invented for these tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bursar.llm import fingerprints, language_id, mixing, ngram_join, packing, quality_model, queries, sharding, target_likeness, token_counts, url_rules
from bursar.llm.components import connected_components
from bursar.llm.neighbours import with_next_row

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["river", "stone", "Amber", "quick", "lantern", "of", "the", "a", "meadow", "élan", "copper", "under", "seven", "ships", "salt", "orchard"]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ",", "s"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 120).split(" ")
    texts = [" ".join(base)] * 3 + [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 120, 17)]
    texts += [prose(i, 3 + 9 * i) for i in range(2, 20)] + [None, "", " \n\t", "One", "one", "two words", "Two  WORDS\n", "x" * 3000, "a b " * 4000, prose(5, 6000), "a\x0bb\x1cc d"]
    return [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize(("k", "num", "den"), [(3, 90, 100), (5, 8, 10), (1, 1, 2)])
def test_links_equal_brute_force(docs, rows, k, num, den):
    sets = {}
    for i, text, *_ in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
        sets[i] = {tuple(found[j : j + k]) for j in range(max(1, len(found) - k + 1))} if found else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a != b and sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.link_documents(docs, k=k, similarity=(num, den)).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_one_document_of_each_group_stays(docs):
    kept = {r["doc_id"] for r in ngram_join.one_of_each_group(docs).collect()}
    assert 0 in kept and not kept & {1, 2}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50, 90)] + [(3, 3), (7, 5), (7, 5), (None, 4)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
    assert {k: v for k, v in found.items() if k != v} == {i: 50 for i in range(51, 91)} | {7: 5}


def test_fingerprints(docs, rows):
    found = {r["doc_id"]: r["f"] for r in docs.select("doc_id", fingerprints.fingerprint("text").alias("f")).collect()}
    by_text = {}
    for i, text, *_ in rows:
        assert by_text.setdefault(text or "", found[i]) == found[i]
    assert found[0] != found[5] and found[[t for _, t, *_ in rows].index(None)] == ""


def test_a_text_is_parsed_alike_alone_and_beside_others(rows):
    texts = [text for _, text, *_ in rows if text] + ["no two bytes alike", "llama"]
    together = fingerprints.parse(pa.array(texts))
    for text, names, beside in zip(texts, together, [*texts[1:], texts[0]], strict=True):
        assert fingerprints.parse(pa.array([text]))[0].tolist() == names.tolist() == fingerprints.parse(pa.array([beside, text]))[1].tolist()


def test_equal_passages_get_the_same_phrases_wherever_they_stand():
    passage = prose(30, 300)
    one, two, other = (set(x.tolist()) for x in fingerprints.parse(pa.array([prose(31, 7) + passage, passage + prose(32, 40), prose(33, 300)])))
    assert len(one & two) > 0.7 * len(one) and len(one & other) < 0.2 * len(one)


def test_next_row_is_that_of_the_next_id(docs, rows):
    found = {r["doc_id"]: r["next_n_chars"] for r in with_next_row(docs.select("doc_id", "n_chars"), "doc_id", ["n_chars"]).collect()}
    assert found == {i: rows[(i + 1) % len(rows)][4] for i in range(len(rows))}


def test_piece_counts_equal_greedy_matching():
    pieces = [(b"a", False), (b"b", False), (b"ab", False), (b"abc", False), (b"bcd", False), (b"cab", True), (b"a", True), (b"b", True), (b"c", False), (b"c", True), (b"d", True), (b"abcda", True)]
    counter, known = token_counts.PieceCounter(pieces), {p + b"$" * end for p, end in pieces}

    def greedy(word):
        rest, n = word.encode() + b"$", 0
        while rest:
            size = next((k for k in range(len(rest), 0, -1) if rest[:k] in known), 0)
            if not size:
                return 1
            rest, n = rest[size:], n + 1
        return n

    draw = random.Random(3)
    for _ in range(3000):
        word = "".join(draw.choices("abcde", [5, 5, 5, 2, 0.2], k=draw.randint(1, 12)))
        assert counter[word] == greedy(word), word


def test_token_counts(docs, rows):
    found = {r["doc_id"]: r for r in token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()}
    assert all(found[i]["n_tokens"] >= found[i]["n_words"] == len(token_counts.WORD.findall(t or "")) for i, t, *_ in rows)


def test_mixture_keeps_all_documents_and_the_repeat_limit(docs, rows):
    found = mixing.mix_sources(docs, most_repeats=3).collect()
    times = {i: sum(r["doc_id"] == i for r in found) for i, *_ in rows}
    assert min(times.values()) == 1 and max(times.values()) <= 3
    assert all(0 <= r["mix_position"] <= 1 for r in found)


def test_sources_weigh_by_tokens_not_bytes(spark, scratch_dir):
    # Both sources have equally many bytes, but digits between letters make several times the tokens.
    texts = [("of the people and the " * 10, "plain"), ("q7" * 110, "codes")]
    docs = spark.createDataFrame([(i, *texts[i % 2]) for i in range(80)], "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for mixed in (corpus_pipeline.mixed_sources(spark, docs, scratch_dir), queries.source_mixture(spark, scratch_dir)):
        assert {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()} == {"plain": 80, "codes": 40}


def test_mixing_meets_an_entropy(spark):
    sources = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    weights = np.array([0.7, 0.2, 0.1]) ** mixing.mixing_exponent(sources, entropy=1.0)
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(1.0, abs=1e-3)


def test_shards_are_even_and_gapless(docs, rows, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 5)
    found = sharding.shuffle_into_shards(docs.union(docs), 7, seed=4).collect()
    slots = [sorted(r["slot"] for r in found if r["shard"] == s) for s in range(7)]
    assert all(x == list(range(len(x))) for x in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sorted(r["doc_id"] for r in found) == sorted(2 * [i for i, *_ in rows])


def test_pieces_hold_all_tokens_and_fit(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    theirs = Tokenizer.from_file(path)
    pieces = packing.token_pieces(docs, path, 64, 2)
    by_doc = {}
    for r in sorted(pieces.collect(), key=lambda r: r["piece"]):
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and len(r["ids"]) == r["length"] <= 64
        assert r["piece"] == 0 or r["length"] == 64
        assert r["start"] == len(by_doc.get(r["doc_id"], []))
        by_doc.setdefault(r["doc_id"], []).extend(r["ids"])
    assert by_doc == {i: [*theirs.encode(t or "", add_special_tokens=False).ids, 2] for i, t, *_ in rows}
    sequences = {r["sequence_id"]: len(r["ids"]) for r in packing.training_sequences(packing.pack(pieces, 64)).collect()}
    assert max(sequences.values()) <= 64 and sum(sequences.values()) == sum(map(len, by_doc.values()))
    assert len(sequences) <= 1.1 * sum(sequences.values()) / 64 + 2


def test_text_statistics(docs, rows):
    for r in target_likeness.text_statistics(docs).collect():
        text = r["text"] or ""
        found = words(text)
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        times = {w: windows.count(w) for w in set(windows)} if len(windows) < 3000 else {w: 2 - (windows[::-1].index(w) == len(windows) - 1 - windows.index(w)) for w in set(windows)}
        inside = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if words(x)]
        expected = (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected, r["doc_id"]


def test_texts_are_cut_into_words_once_for_all_rules(docs):
    table, trusted = docs.withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2)))), docs.where("doc_id < 9 or text is null")
    judged = target_likeness.judge_documents(table, trusted)
    assert judged._jdf.queryExecution().optimizedPlan().toString().count("split(") == 2  # words and lines
    ratios = target_likeness.likelihood_ratios(table, trusted)
    apart = target_likeness.likeness_score(target_likeness.text_statistics(table), ratios)
    assert apart.columns == [c for c in judged.columns if c not in ("base_failed", "kept")]
    assert sorted(map(str, apart.collect())) == sorted(map(str, judged.select(apart.columns).collect()))


def test_texts_unlike_the_trusted_ones_go(spark):
    good, bad = [prose(i, 80) for i in range(60)], [" ".join(f"zz{i}%{j}" for j in range(40)) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    judged = target_likeness.judge_documents(docs, docs.where("doc_id < 40")).collect()
    assert {r["doc_id"] for r in judged if r["kept"]} == set(range(60))


def test_many_different_words_do_not_hide_the_bad_texts(spark):
    draw = random.Random(8)
    texts = [" ".join(f"g{draw.randrange(60_000)}" for _ in range(300)) for _ in range(1000)] + [" ".join(f"b{draw.randrange(3000)}" for _ in range(200)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judged = target_likeness.judge_documents(docs, docs.where("doc_id < 1000")).collect()
    assert {r["doc_id"] for r in judged if r["kept"]} == set(range(1000))


def test_url_rules(spark):
    rules = [url_rules.Rule("com", "/", "allow"), url_rules.Rule("example.com", "/en/", "block"), url_rules.Rule("net", "/es/", "block")]
    urls = ["http://A.Example.com/en/1", "https://example.com/fr?x=1", "https://notexample.com/en/", "http://x.net/es/?q=/", "http://x.net?y=/es/", "nothing", None, "http://com", "x://y.org#/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    mined = url_rules.mine_rules(spark.createDataFrame([], "url string, label boolean"))
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules, mined).collect()}
    assert [found[i] for i in range(len(urls))] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("example.com", "/fr", "com/", "allow"),
        ("notexample.com", "/en/", "com/", "allow"),
        ("x.net", "/es/", "net/es/", "block"),
        ("x.net", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("com", "", None, "allow"),
        ("y.org", "", None, "allow"),
    ]


def test_mined_rules_block_what_came_with_the_label(spark):
    labelled = [(f"http://h{i % 9}.org/{'ads' if i % 3 == 0 else 'news'}/{i}?id={i}", i % 3 == 0) for i in range(600)]
    mined = url_rules.mine_rules(spark.createDataFrame(labelled, "url string, label boolean"))
    pages = spark.createDataFrame([(1, "https://new.org/ads/7"), (2, "https://new.org/news/7"), (3, "https://new.org/ads/7")], "page_id long, url string")
    assert {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(pages, [], mined).collect()} == {1: "block", 2: "allow", 3: "block"}


def test_rules_reach_the_end_of_long_urls(spark):
    folders = "/".join(f"part{c}" for c in "abcdefghijklmnopqrstuvwxyz")
    url = f"http://www.shop.example.org/{folders}/?%s=1"
    mined = url_rules.mine_rules(spark.createDataFrame([(url % ("track" if i % 3 == 0 else "page"), i % 3 == 0) for i in range(600)], "url string, label boolean"))
    pages = spark.createDataFrame([(1, url % "track"), (2, url % "page"), (3, "http://new.net/?track=2")], "page_id long, url string")
    assert {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(pages, [], mined).collect()} == {1: "block", 2: "allow", 3: "block"}


def test_quality_model_learns_and_flat_trees_agree_with_their_text(spark):
    texts = [(prose(i, 30 + i % 50), 1) for i in range(200)] + [(" ".join(["Loud!!"] * (20 + i)), 0) for i in range(100)]
    labelled = spark.createDataFrame(texts, "text string, label int")
    model = quality_model.train_quality_model(labelled.where(F.xxhash64("text") % 4 != 0))
    scored = labelled.where(F.xxhash64("text") % 4 == 0).select("label", quality_model.quality_score(F.col("text"), model).alias("s")).collect()
    assert all((r["s"] > 0.5) == (r["label"] == 1) for r in scored)
    assert quality_model.train_quality_model(labelled.where("label = 1")).score(np.zeros((2, 3))).tolist() == [1.0, 1.0]


def test_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    found = language_id.identify_languages(docs.where(fold == 2), language_id.learn_languages(docs.where(fold != 2))).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95


def test_rare_languages_are_learned_from_shorter_samples(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_CHARACTERS", 250 * 1000)
    docs = spark.range(2500).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), F.lit(80)).alias("text"), F.concat(F.lit("l"), F.col("id") % 250).alias("lang"))
    known = language_id.learn_languages(docs)
    assert len(known) == 250 and {len(x) for x in known.values()} == {4 * 250 + 3}


def test_odd_and_empty_tables(docs, empty):
    for table in (docs, empty):
        table = table.withColumns({"shard": F.lit("x"), "rule": F.lit(1), "lang_pred": F.lit(0), "n_tokens": F.lit("y"), "mix_pass": F.lit("z"), "digest": F.lit(2)})
        n = table.count()
        path = os.environ["TOKENIZER_DIR"]
        known = language_id.learn_languages(table)
        assert language_id.identify_languages(table, known).count() == n
        assert all(r["lang_pred"] == "und" for r in language_id.identify_languages(table, {}).collect())
        assert sharding.shuffle_into_shards(table, 3).count() == n
        assert ngram_join.link_documents(table).count() == n
        assert mixing.mix_sources(table).count() == n
        assert token_counts.count_tokens(table, os.path.join(path, "word_bpe_49k.json")).count() == n
        assert packing.pack_documents(table, os.path.join(path, "byte_bpe_50k.json")).select("doc_id").distinct().count() == n
        assert target_likeness.judge_documents(table, table.limit(0)).count() == n
        assert with_next_row(table.select("doc_id", "text"), "doc_id", ["text"]).count() == n
        model = quality_model.train_quality_model(table.withColumn("label", F.lit(None)))
        assert table.select(quality_model.quality_score(F.col("text"), model).alias("s")).where("s between 0 and 1").count() == n
