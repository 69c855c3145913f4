"""URL filtering by mined token combinations.

Fixed host rules judge some URLs. From these labels frequent combinations of URL
tokens are mined (FP-growth), and combinations that nearly always mean ``block``
become rules for the URLs that no host rule covers. A combination must tell more than
which sites a host rule names: it has to separate blocked from allowed URLs of the
same domain, and two host rules must agree on it. Rules are found through an inverted
index from their rarest token.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import corpus_table, stored

#: (host, path, verdict): for the host with its subdomains, and paths that start so.
HOST_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: A rule needs this share of the labelled URLs, and this number of them: fewer prove nothing in a small table.
MIN_SUPPORT = 0.005
MIN_URLS = 25
MIN_CONFIDENCE = 0.9
#: Host rules that block a combination, and the greatest probability that its URLs are
#: blocked by chance, given the share of blocked URLs in their domains.
MIN_HOST_RULES = 2
MAX_CHANCE = 0.05
_BLOCK, _ALLOW = "verdict:block", "verdict:allow"


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_rule(host: Column, path: Column, rules=HOST_RULES) -> Column:
    """The longest matching rule as a struct of rule and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: names in the host without its last part, and words of the path without numbers."""
    names = F.transform(F.split(F.regexp_replace(host, r"\.?[^.]*$", ""), r"[.-]"), lambda t: F.concat(F.lit("host:"), t))
    words = F.transform(F.split(F.lower(path), r"[^\p{L}]+"), lambda t: F.concat(F.lit("path:"), t))
    return F.array_except(F.array_distinct(F.concat(names, words)), F.array(F.lit("host:"), F.lit("path:")))


def found_rules(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, mined, confidence) for every rule that occurs in a distinct token set.

    The tokens of a set look up the rules filed under them; a rule is filed under its rarest token.
    """
    seen = sets.select("tokens", F.explode("tokens").alias("token"))
    counts = seen.groupBy("token").count()
    filed = rules.select(F.col("tokens").alias("mined"), "confidence", F.explode("tokens").alias("token")).join(counts, "token")
    filed = filed.groupBy("mined", "confidence").agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    return seen.join(filed, "token").filter(F.size(F.array_except("mined", "tokens")) == 0).select("tokens", "mined", "confidence")


def general_rules(rules: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rules that hold within domains and for several host rules.

    Only domains with both verdicts can show that a combination, and not the domain, means ``block``.
    """
    block = F.when(F.col("verdict") == "block", F.col("n")).otherwise(0)
    domain = F.substring_index("host", ".", -2).alias("domain")
    sets = stored(labelled.groupBy("tokens", domain, "rule", "verdict").agg(F.count("*").alias("n")), "labelled")
    share = sets.groupBy("domain").agg((F.sum(block) / F.sum("n")).alias("share"))
    uses = found_rules(sets.select("tokens").distinct(), rules).join(sets, "tokens").join(share, "domain")
    mixed = F.col("share") < 1
    held = uses.groupBy(F.col("mined").alias("tokens")).agg(
        F.count_distinct(F.when(F.col("verdict") == "block", F.col("rule"))).alias("host_rules"),
        F.sum(F.when(mixed, block)).alias("blocked"),
        F.sum(F.when(mixed, F.col("n"))).alias("all"),
        F.sum(F.when(mixed & (F.col("share") > 0), block * F.log("share"))).alias("chance"),
    )
    held = held.filter((F.col("host_rules") >= MIN_HOST_RULES) & (F.col("blocked") >= MIN_CONFIDENCE * F.col("all")) & (F.col("chance") <= math.log(MAX_CHANCE)))
    return rules.join(held.select("tokens"), "tokens", "left_semi")


def url_baskets(labelled: DataFrame) -> DataFrame:
    """``items`` of every labelled URL: its tokens and its verdict.

    Tokens that always occur together, like those of a site's common path, select the same
    URLs in any combination. The first stands for all, which keeps combinations few.
    """
    rows = stored(labelled.select("tokens", "verdict", F.monotonically_increasing_id().alias("row")), "labelled")
    seen = rows.select("row", F.explode("tokens").alias("token"))
    where = F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("where")
    tokens = seen.groupBy("token").agg(F.count("*").alias("n"), where)
    first = tokens.groupBy("n", "where").agg(F.min("token").alias("token")).select("token")
    label = F.when(F.col("verdict") == "block", F.lit(_BLOCK)).otherwise(F.lit(_ALLOW))
    baskets = seen.join(first, "token", "left_semi").groupBy("row").agg(F.collect_list("token").alias("tokens"))
    return rows.select("row", label.alias("label")).join(baskets, "row").select(F.concat("tokens", F.array("label")).alias("items"))


def mined_rules(labelled: DataFrame, min_urls: int = MIN_URLS) -> DataFrame:
    """Token combinations that mean ``block``: (tokens, confidence, support).

    ``labelled`` has host, tokens, and the host rule with its verdict. A combination is
    left out if a part of it is a rule already. It needs ``MIN_SUPPORT`` of the URLs, and ``min_urls`` of them.
    """
    baskets = stored(url_baskets(labelled), "baskets")
    support = min(1.0, max(MIN_SUPPORT, min_urls / max(baskets.count(), 1)))
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=MIN_CONFIDENCE).fit(baskets).associationRules
    rules = stored(rules.filter(F.array_contains("consequent", _BLOCK)).select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"), "combinations")
    rules = stored(general_rules(rules, labelled), "rules")
    smaller = rules.select(F.col("tokens").alias("part"))
    contains = (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0)
    anchored = smaller.withColumn("token", F.element_at("part", 1))
    redundant = rules.select("tokens", F.explode("tokens").alias("token")).join(anchored, "token").filter(contains).select("tokens").distinct()
    return rules.join(redundant, "tokens", "left_anti")


def filtered_urls(pages: DataFrame, min_urls: int = MIN_URLS) -> DataFrame:
    """Every row's page_id, host, path, rule, verdict, and the mined rule that decided.

    A host rule decides first; else a URL is blocked if a mined combination occurs in
    it, and allowed otherwise. A null URL or one without ``://`` has an empty host
    and path and is allowed. Repeated rows are judged, and counted, each.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("fixed", host_rule(F.col("host"), F.col("path"))).withColumn("tokens", F.array_sort(url_tokens(F.col("host"), F.col("path"))))
    pages = stored(pages, "urls")
    rules = mined_rules(pages.filter("fixed is not null").select("host", "tokens", "fixed.rule", "fixed.verdict"), min_urls)

    # Each distinct token set is matched once.
    hits = found_rules(pages.filter("fixed is null and size(tokens) > 0").select("tokens").distinct(), rules)
    best = hits.groupBy("tokens").agg(F.max(F.struct("confidence", "mined")).alias("best")).select("tokens", F.col("best.mined").alias("mined"))

    judged = pages.join(best, "tokens", "left")
    mined = F.when(F.col("fixed").isNull(), F.col("mined"))
    verdict = F.when(F.col("fixed").isNotNull(), F.col("fixed.verdict")).when(F.col("mined").isNotNull(), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fixed.rule").alias("rule"), verdict.alias("verdict"), F.array_join(mined, " ").alias("mined_rule"))


def filtered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every row of the pages table."""
    return filtered_urls(corpus_table(spark, folder, "pages").select("page_id", "url"))
