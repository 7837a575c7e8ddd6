"""Filter URLs by given host rules and by association rules mined from labelled URLs.

A given rule fits a host, its subdomains and all paths that start with the
rule's path; the longest rule that fits decides. URLs that no rule fits are
judged by rules of the form "these words together mean block", mined from
labelled URLs. So a family of blocked sites is known by its words when it moves
to a new domain. The words that the given rules name are left out: they explain
the labels, and say nothing about other hosts.

A rule must hold for a least number of blocked URLs and reach a confidence. A
word that does so by itself is a rule; Spark's FP-growth combines the words that
occur in blocked and in other URLs. A combination stays only if no rule on fewer
of its words remains. Rules are matched through an inverted index from token to rule: a URL matches a rule if
it holds as many of its words as the rule has.

A null URL or one without ``://`` has an empty host and path, no words, and
is allowed, as is any URL that no rule blocks.
"""

from __future__ import annotations

import re

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpwright.llm.common import staged

BLOCK, ALLOW = "block", "allow"

#: Rules for whole hosts: host, path, verdict.
HOST_RULES = [("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK),
              ("org", "/fr/", ALLOW)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def with_host_rules(pages: DataFrame, rules: list[tuple[str, str, str]], url: str = "url") -> DataFrame:
    """Add ``host, path``, the longest fitting ``rule`` and its verdict as ``ruled``; both null if none fits."""
    host, path = host_and_path(F.col(url))
    rule = ruled = F.lit(None).cast("string")
    # The shortest rule is tried last: conditions are built from it outwards.
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = (F.concat(F.lit("."), "host").endswith("." + name)) & F.col("path").startswith(start)
        rule, ruled = F.when(fits, name + start).otherwise(rule), F.when(fits, verdict).otherwise(ruled)
    return pages.withColumns({"host": host, "path": path}).withColumns({"rule": rule, "ruled": ruled})


def tokens(rules: list[tuple[str, str, str]]) -> Column:
    """The distinct words of a URL's host and path, in lower case, without those that the rules name."""
    named = sorted({w for host, path, _ in rules for w in re.split(r"\W+", f"{host}{path}".lower())} | {""})

    def words(part: str) -> Column:
        found = F.filter(F.split(F.lower(part), r"[^\p{L}\p{N}]+"), lambda x: ~x.isin(named))
        return F.transform(found, lambda x: F.concat(F.lit(f"{part}:"), x))

    return F.array_distinct(F.concat(words("host"), words("path")))


def mine_rules(labelled: DataFrame, key: str, support: int, confidence: float) -> DataFrame:
    """Association rules ``rule_id, tokens`` that lead to ``block``; input: ``key, tokens, ruled``."""
    blocked = F.coalesce(F.col("ruled") == BLOCK, F.lit(False))
    words = labelled.select(key, blocked.alias("blocked"), F.explode("tokens").alias("token"))
    counts = words.groupBy("token").agg(F.count("*").alias("n"), F.count_if("blocked").alias("n_blocked"))
    frequent = staged(counts.where(F.col("n_blocked") >= support), "url-words")
    alone = F.col("n_blocked") >= confidence * F.col("n")
    single = frequent.where(alone).select(F.array("token").alias("tokens"))
    mark = F.when(F.max("blocked"), F.array(F.lit(BLOCK))).otherwise(F.array().cast("array<string>"))
    baskets = staged(words.join(frequent.where(~alone).select("token"), "token").groupBy(key).agg(
        F.concat(F.collect_set("token"), mark).alias("items")), "url-baskets")
    share = min((support - 0.5) / max(baskets.count(), 1), 1.0)
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=confidence).fit(baskets)
    found = (model.associationRules.where(F.col("consequent")[0] == BLOCK)
             .select(F.sort_array("antecedent").alias("tokens")).where(F.size("tokens") > 0)).union(single)
    found = staged(found.withColumn("rule_id", F.xxhash64("tokens")), "url-rules")
    # A rule says nothing new if some of its words make a rule by themselves.
    index = found.select("rule_id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    other = index.toDF("other_id", "other_n", "token")
    needless = (index.join(other, "token").where("other_n < n").groupBy("rule_id", "other_id", "other_n").count()
                .where("count = other_n").select("rule_id").distinct())
    return found.join(needless, "rule_id", "left_anti")


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = HOST_RULES, key: str = "page_id", url: str = "url",
          support: int = 10, confidence: float = 0.9) -> DataFrame:
    """Add ``host, path, rule, verdict`` to each page.

    The verdicts of the host rules are the labels to learn from. URLs without
    one count against a mined rule, so it must hold for most URLs that it
    matches. ``support`` is a number of blocked URLs, whatever the size of the
    table. FP-growth keeps the words it combines on the driver: those found in
    that many blocked URLs, but too often elsewhere to be rules by themselves.
    """
    ruled = with_host_rules(pages, rules, url)
    cut = staged(ruled.select(key, "host", "path", "ruled").withColumn("tokens", tokens(rules)), "url-tokens")
    index = staged(mine_rules(cut, key, support, confidence).select(
        "rule_id", F.size("tokens").alias("n"), F.explode("tokens").alias("token")), "url-index")
    open_ = cut.where("ruled is null").select("host", "path", F.explode("tokens").alias("token")).distinct()
    blocked = (open_.join(index, "token").groupBy("host", "path", "rule_id", "n").count().where("count = n")
               .select(F.col("host").alias("_host"), F.col("path").alias("_path")).distinct())
    return (ruled.join(blocked, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
            .withColumn("verdict", F.coalesce("ruled", F.when(F.col("_host").isNotNull(), BLOCK).otherwise(ALLOW)))
            .drop("_host", "_path", "ruled"))
