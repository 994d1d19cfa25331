"""URL verdicts from explicit rules and from token combinations mined with FP-growth.

Explicit rules label the URLs they cover. Frequent token combinations of these URLs that nearly
always carry one verdict become rules for all other URLs.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.reuse import shared

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """Longest rule that covers a URL, or NULL. `host/path` covers that host, its subdomains, and
    every path that starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, _, start = rule.partition("/")
        covers = ((host == site) | host.endswith("." + site)) & path.startswith("/" + start)
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens: `host:` labels, `path:` segments and `query:` keys; numbers are one token."""
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    named = lambda kind, parts: F.transform(parts, lambda p: F.concat(F.lit(kind), F.regexp_replace(p, "[0-9]+", "0")))
    keys = F.transform(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1))
    tokens = F.concat(named("host:", F.split(host, r"\.")), named("path:", F.split(path, "/")), named("query:", keys))
    return F.array_distinct(F.filter(F.coalesce(tokens, F.array().cast("array<string>")), lambda t: ~t.endswith(":")))


def mine_rules(labelled: DataFrame, support: float, confidence: float) -> DataFrame:
    """Token combinations of `tokens` that carry one `verdict`, as `tokens`, `verdict`, `confidence`, `support`.

    `support` is the least share of the labelled URLs that must have the combination and the
    verdict; it also bounds how many combinations there can be.
    """
    items = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items).associationRules
    verdict = F.col("consequent")[0]
    return (rules.where(verdict.startswith("verdict:"))
            .select(F.sort_array("antecedent").alias("tokens"), F.substring(verdict, 9, 100).alias("verdict"), "confidence", "support"))


def judge_urls(pages: DataFrame, rules: dict[str, str], support: float = 0.002, confidence: float = 0.9,
               default: str = "allow") -> DataFrame:
    """Verdict for every page: `page_id`, `host`, `path`, `rule`, `verdict`, `confidence`.

    `rules` maps `host/path` rules to verdicts; the longest that covers the URL decides, with
    confidence 1. Elsewhere the mined combination with the highest confidence, then support,
    decides, or `default` (confidence NULL) where none fits. A NULL URL, or one without `://`, has
    an empty host and path. Repeated rows are judged alike and all stay; other columns are ignored.

    Mined rules are found by an inverted index: each stands under one of its tokens, so a URL meets
    it once at most. URLs with equal tokens are matched once.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    parts = shared(parts.select("page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"),
                                F.sort_array(url_tokens(F.col("url"), F.col("host"), F.col("path"))).alias("tokens")))
    given = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]
    labelled = parts.where("rule IS NOT NULL").select("tokens", given.alias("verdict"))
    mined = shared(mine_rules(labelled, support, confidence))
    # The token with the fewest URLs under it is not known per rule; the longest is a good guess.
    index = mined.select(F.array_sort("tokens", lambda a, b: F.length(b) - F.length(a))[0].alias("token"),
                         F.col("tokens").alias("needed"), F.col("verdict").alias("mined"), "confidence", "support")
    open_tokens = parts.where("rule IS NULL").select("tokens").distinct()
    hits = (open_tokens.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
            .where(F.size(F.array_except("needed", "tokens")) == 0))
    best = hits.groupBy("tokens").agg(F.max(F.struct(
        "confidence", "support", F.size("needed").alias("size"), "mined")).alias("best"))
    return (parts.join(best, ["tokens"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce(given, F.when(F.col("rule").isNull(), F.col("best.mined")), F.lit(default)).alias("verdict"),
        F.when(F.col("rule").isNotNull(), F.lit(1.0)).otherwise(F.col("best.confidence")).alias("confidence")))
