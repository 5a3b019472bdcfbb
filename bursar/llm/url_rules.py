"""URL filters: hand-written host and path rules, then rules mined from labelled URLs.

Mining looks for combinations of URL tokens that come with a label: Spark's
FP-growth finds the frequent ones, and those stay that are frequent and sure
enough. To judge a URL, its tokens are looked up in an index from token to
rules; a rule matches if all its tokens are there, or others that always came with them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.llm.staging import small_side, staged

# A mined rule needs so many labelled URLs with all its tokens, and such a share of them with the label.
LEAST_URLS = 50
LEAST_CONFIDENCE = 0.8
_LABEL = "label"


class Rule(NamedTuple):
    """Holds for ``host`` (lower case) and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (after the first ``://``, A-Z in lower case) and the path; both empty without ``://`` or URL."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name (``host/path``) and verdict of the longest rule that fits, or nulls."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.host + rule.path).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def url_tokens(url: Column) -> Column:
    """The host with each of its parent domains, the folders of the path without numbers, and the names of parameters."""
    host, path = host_and_path(url)
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(F.lit("host "), F.array_join(F.slice(labels, -i, i), ".")))
    folders = F.transform(F.filter(F.split(path, "/"), lambda x: (x != "") & ~x.rlike("[0-9]")), lambda x: F.concat(F.lit("path "), x))
    names = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)="), F.lit(1)), lambda x: F.concat(F.lit("parameter "), x))
    return F.when(host != "", F.array_distinct(F.concat(hosts, folders, names))).otherwise(F.array().cast("array<string>"))


def mine_rules(labelled: DataFrame, url_col: str = "url", label_col: str = "label") -> DataFrame:
    """``rule_id, tokens, confidence, urls``: the token combinations that come with a true label often and surely enough.

    ``tokens`` is a list of lists. Those in one list always came together, so a
    URL needs only one token of each. Rows without a URL or label teach
    nothing; no rows give no rules.
    """
    rows = labelled.select(F.col(label_col).alias("label"), url_tokens(F.col(url_col)).alias("tokens")).where("label is not null and size(tokens) > 0")
    each = staged(rows.withColumn("row", F.monotonically_increasing_id()), "labelled").select("row", "label", F.explode("tokens").alias("token"))
    # The first of the tokens that occur in the very same rows stands for all: n of them would make 2^n combinations.
    seen = each.groupBy("token").agg(F.count("*").alias("n"), F.sum(F.xxhash64("row").cast("decimal(20,0)")).alias("rows")).where(F.col("n") >= LEAST_URLS)
    together = staged(seen.groupBy("n", "rows").agg(F.array_sort(F.collect_list("token")).alias("tokens")).select(F.col("tokens")[0].alias("item"), "tokens"), "items")
    kept = each.join(small_side(together.select(F.col("item").alias("token"))), "token").groupBy("row").agg(F.max("label").alias("label"), F.collect_list("token").alias("items"))
    baskets = staged(kept.select(F.when(F.col("label"), F.concat("items", F.array(F.lit(_LABEL)))).otherwise(F.col("items")).alias("items")), "baskets")
    n = max(baskets.count(), 1)
    # The support counts URLs with the label, so that a rule's URLs are at least as many.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, LEAST_URLS * LEAST_CONFIDENCE / n), minConfidence=LEAST_CONFIDENCE).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(_LABEL)))
    rules = rules.select(F.array_sort("antecedent").alias("items"), "confidence", F.round(F.col("support") * n / F.col("confidence")).cast("long").alias("urls"))
    rules = rules.where(F.col("urls") >= LEAST_URLS).select(F.xxhash64("items").alias("rule_id"), "confidence", "urls", F.explode("items").alias("item"))
    rules = rules.join(small_side(together), "item").groupBy("rule_id", "confidence", "urls").agg(F.collect_list("tokens").alias("tokens"))
    return staged(rules.select("rule_id", "tokens", "confidence", "urls"), "rules")


def matching_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """The distinct URLs that hold a token of each list of a rule, with the highest ``confidence`` among such rules."""
    index = rules.select("rule_id", "confidence", F.size("tokens").alias("needed"), F.posexplode("tokens").alias("place", "any")).withColumn("token", F.explode("any")).drop("any")
    found = urls.select(F.col(url_col).alias("url")).distinct().select("url", F.explode(url_tokens(F.col("url"))).alias("token")).join(small_side(index), "token")
    whole = found.groupBy("url", "rule_id").agg(F.size(F.collect_set("place")).alias("held"), F.first("needed").alias("needed"), F.first("confidence").alias("confidence"))
    return whole.where("held = needed").groupBy("url").agg(F.max("confidence").alias("confidence"))


def judge_urls(pages: DataFrame, rules: list[Rule], mined: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` and ``confidence``; columns of these names are replaced.

    The longest rule of ``rules`` that fits decides. Where none does, a match
    with a mined rule means ``block``, and its confidence is given; anything
    else, a null URL too, is allowed.
    """
    host, path = host_and_path(F.col(url_col))
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "confidence")]
    judged = pages.select(*names, host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "_verdict": verdict})
    hits = matching_urls(judged.where("rule is null"), mined, url_col).withColumnRenamed("url", "_url")
    judged = judged.join(small_side(staged(hits, "hits")), (F.col(url_col) == F.col("_url")) & F.col("rule").isNull(), "left")
    verdict = F.coalesce("_verdict", F.when(F.col("confidence").isNotNull(), "block"), F.lit("allow"))
    return judged.select(*names, "host", "path", "rule", verdict.alias("verdict"), "confidence")
