"""Judging URLs by host rules and by token combinations mined from labelled pages."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BAD = "=bad"  # no URL token holds "="


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path; both empty for a null url or one without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, else nulls.

    A rule ``host/path`` fits its host and all subdomains, if the path starts
    with the rule's.
    """
    found = verdict = None
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)) if found is None else found.when(fits, F.lit(rule))
        verdict = F.when(fits, F.lit(rules[rule])) if verdict is None else verdict.when(fits, F.lit(rules[rule]))
    return (F.lit(None).cast("string"),) * 2 if found is None else (found, verdict)


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: host labels as ``host:x``, path words as ``path:x``; numbers are left out."""
    host, path = host_and_path(url)
    labels = F.transform(F.filter(F.split(host, "\\."), lambda x: x != ""), lambda x: F.concat(F.lit("host:"), x))
    parts = F.filter(F.split(F.lower(path), "[^\\p{L}\\p{N}]+"), lambda x: (x != "") & ~x.rlike("^\\p{N}+$"))
    return F.array_distinct(F.concat(labels, F.transform(parts, lambda x: F.concat(F.lit("path:"), x))))


def mine_rules(labelled: DataFrame, url: str = "url", bad: str = "bad",
               min_support: float = 0.001, min_confidence: float = 0.6) -> DataFrame:
    """Token combinations that mark bad pages: ``items``, ``confidence``, ``support``.

    FP-growth runs on all labelled URLs, each a basket of its tokens and of a
    mark if it is bad. A combination stays if it is frequent, bad often enough,
    and no smaller one with at least its confidence is contained in it.
    ``min_support`` bounds the number of rules, whatever the number of pages.
    """
    basket = F.when(F.col(f"`{bad}`"), F.array_append(url_tokens(F.col(f"`{url}`")), F.lit(BAD))).otherwise(url_tokens(F.col(f"`{url}`")))
    baskets = labelled.where(F.col(f"`{url}`").isNotNull() & F.col(f"`{bad}`").isNotNull()).select(basket.alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.where(F.col("consequent")[0] == BAD)
             .select(F.array_sort("antecedent").alias("items"), "confidence", "support"))
    smaller = rules.select(F.col("items").alias("part"), F.col("confidence").alias("sure"), F.explode("items").alias("item"))
    contained = (rules.withColumn("item", F.explode("items")).join(smaller, "item")
                 .where((F.size("part") < F.size("items")) & (F.size(F.array_except("part", "items")) == 0)
                        & (F.col("sure") >= F.col("confidence"))).select("items").distinct())
    return rules.join(contained, "items", "left_anti")


def matching_urls(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Distinct URLs that hold all tokens of a rule, with the highest confidence of such rules.

    Each rule stands in an inverted index under its rarest token alone, so a
    URL meets only the few rules that its own rare tokens lead to.
    """
    seen = urls.select(F.col(f"`{url}`").alias("url")).where("url is not null").distinct().withColumn("tokens", url_tokens(F.col("url")))
    posts = seen.select("url", "tokens", F.explode("tokens").alias("item"))
    often = posts.groupBy("item").count()
    index = (rules.select("items", "confidence", F.explode("items").alias("item")).join(often, "item")
             .groupBy("items", "confidence").agg(F.min_by("item", F.struct("count", "item")).alias("item")))
    return (posts.join(index, "item").where(F.size(F.array_except("items", "tokens")) == 0)
            .groupBy("url").agg(F.max("confidence").alias("confidence")))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], url: str = "url", bad: str = "bad") -> DataFrame:
    """Append ``host``, ``path``, ``rule``, ``verdict`` and ``confidence`` to the struct ``row`` of input columns.

    A fitting host rule decides; other URLs are blocked if a mined combination
    matches and allowed if not. A null url or one without ``://`` has empty
    parts, no rule and is allowed. Without labels nothing is mined. Repeated
    rows get equal verdicts.
    """
    hits = matching_urls(pages, mine_rules(labelled, url, bad), url).withColumnRenamed("url", "hit_url")
    host, path = host_and_path(F.col("row")[url])
    out = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"))
    out = out.join(hits, F.col("row")[url] == F.col("hit_url"), "left").withColumn("host", host).withColumn("path", path)
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    mined = F.when(F.col("confidence").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    return out.select("row", "host", "path", rule.alias("rule"), F.coalesce(verdict, mined).alias("verdict"), "confidence")
