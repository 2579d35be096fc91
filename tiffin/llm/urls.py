"""Allow or block urls by host and path rules, and by rules mined from them.

A list of rules settles the urls that it covers. From these the tokens of urls
are learnt that go with either verdict: frequent token sets are mined by
FP-growth, pruned by confidence, and judge all other urls.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
ALLOW, BLOCK = "allow", "block"

# (host, start of the path): verdict, for the host and all its subdomains.
HOST_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end,
    with A-Z in lower case; empty for a null url or one without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        of_host = (host == name) | host.endswith("." + name)
        fits.append(F.when(of_host & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the host's last label and its other labels, the path's folders
    and the ending of its last part."""
    labels = F.split(host, r"\.")
    folders = F.filter(F.split(path, "/"), lambda part: part != "")
    ending = F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1)
    return F.array_distinct(F.concat(
        F.transform(labels, lambda x: F.concat(F.lit("host:"), x)),
        F.transform(folders, lambda x: F.concat(F.lit("path:"), x)),
        F.when(ending != "", F.array(F.concat(F.lit("ending:"), ending))).otherwise(F.array().cast("array<string>"))))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(tokens, verdict, confidence, support) from (tokens, verdict) rows: token sets
    of which at least ``min_confidence`` have one verdict, and that at least
    ``min_support`` of all rows hold together with it."""
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    outcome = F.col("consequent")[0]
    return model.associationRules.where(outcome.startswith("verdict:")) \
        .select(F.col("antecedent").alias("tokens"), F.substring_index(outcome, ":", -1).alias("verdict"), "confidence", "support")


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule (the longest of ``rules``
    that fits, or null) and verdict (the rule's, or else that of the mined rule with
    the highest confidence, then support, that the url's tokens hold; ``allow``
    where none does).

    Null and malformed urls have an empty host and path and match no rule.
    Repeated rows are judged alike; other columns are ignored.
    """
    rules = HOST_RULES if rules is None else rules
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")) \
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)) \
        .withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    verdict_of = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()],
                            F.lit(None).cast("string"))
    urls = urls.withColumn("listed", verdict_of)
    mined = mine_rules(urls.where("listed is not null").select("tokens", F.col("listed").alias("verdict")), min_support, min_confidence) \
        .withColumn("rule_id", F.xxhash64(F.array_sort("tokens"), "verdict"))

    # An inverted index from tokens to rules. Urls are judged by their known tokens alone,
    # and each set of these once.
    index = mined.select("rule_id", "verdict", "confidence", "support", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    known = F.broadcast(index.select("token").distinct().agg(F.collect_set("token").alias("known")))
    open_urls = urls.crossJoin(known) \
        .withColumn("signs", F.when(F.col("listed").isNull(), F.array_sort(F.array_intersect("tokens", "known"))))
    held = open_urls.where(F.size("signs") > 0).select("signs").distinct().select("signs", F.explode("signs").alias("token"))
    best = held.join(index, "token").groupBy("signs", "rule_id", "verdict", "confidence", "support", "size").count() \
        .where("count = size").groupBy("signs").agg(F.max(F.struct("confidence", "support", "verdict")).alias("best"))
    return open_urls.join(best, "signs", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "best.verdict", F.lit(ALLOW)).alias("verdict"))
