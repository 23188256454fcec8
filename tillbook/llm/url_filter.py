"""Allow or block URLs: by the longest fitting rule, else by boosted trees on lexical features."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "url_length", "host_length", "host_labels", "path_length", "depth", "digit_ratio", "hyphens", "parameters",
    "has_fragment", "entropy", "suffix_blocked", "suffix_share",
]


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, `host` and `path` of each page; both parts are empty without `://`."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return (
        pages.select("page_id", F.col("url").cast("string"))
        .withColumn("_rest", F.coalesce(rest, F.lit("")))
        .withColumn("host", F.translate(F.regexp_extract("_rest", "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase))
        .withColumn("path", F.regexp_extract("_rest", "^[^/?#]*([^?#]*)", 1))
        .drop("_rest")
    )


def fitting_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct with `rule` and `verdict`; null if none does.

    A rule is (`host/path`, verdict) and fits its host with all subdomains where
    the URL's path starts with the rule's. The rules become part of the row's expression, so that no page is shuffled.
    """
    found = []
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        value = F.struct(
            F.lit(len(rule)).alias("length"), F.lit(len(host)).alias("host"), F.lit(rule).alias("rule"),
            F.lit(verdict).alias("verdict"),
        )
        found.append(F.when(fits, value))
    found += [F.lit(None).cast("struct<length:int,host:int,rule:string,verdict:string>")] * 2
    return F.greatest(*found)


def _lexical(urls: DataFrame) -> DataFrame:
    """Lexical features of `url`, `host` and `path`, and `suffix`, the host's last label."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
    letters = F.array_distinct(F.split(url, ""))
    return urls.withColumns(
        {
            "url_length": F.log1p(F.length(url)),
            "host_length": F.length("host").cast("double"),
            "host_labels": F.size(F.split("host", r"\.")).cast("double"),
            "path_length": F.log1p(F.length("path")),
            "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")).cast("double"),
            "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / length,
            "hyphens": F.length(F.regexp_replace("host", "[^-]", "")).cast("double"),
            "parameters": F.when(query == "", 0.0).otherwise(F.size(F.split(query, "&")).cast("double")),
            "has_fragment": url.contains("#").cast("double"),
            "entropy": -F.aggregate(
                F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda total, c: total + share(c) * F.log2(share(c))
            ),
            "suffix": F.regexp_extract("host", r"([^.]*)$", 1),
        }
    )


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], training_rows: int = 20_000, trees: int = 12, depth: int = 4
) -> DataFrame:
    """Judge `pages` (page_id, url): page_id, host, path, rule (null if none fits) and verdict (allow or block).

    URLs to which a rule fits are the labelled ones. Boosted trees learn from up
    to `training_rows` of them, picked by a hash of the URL, and judge the rest from length, depth,
    digits, entropy, parameters and how often labelled hosts of the same last label are blocked, counted over all of
    them. With labels of one kind only, or none, the rest gets that verdict, or allow. Null URLs and
    URLs without `://` have no host and are judged by the trees. Repeated rows are judged alike; other columns are
    ignored; an empty table gives an empty result.
    """
    judged = with_host_and_path(pages).withColumn("_fit", fitting_rule(rules))
    labelled = judged.where("_fit is not null").withColumn("label", (F.col("_fit.verdict") == "block").cast("double"))
    by_suffix = (
        labelled.groupBy(F.regexp_extract("host", r"([^.]*)$", 1).alias("suffix"))
        .agg(F.sum("label").alias("blocked"), F.count(F.lit(1)).alias("seen"))
    )
    total = by_suffix.agg(F.sum("blocked"), F.sum("seen")).first()
    blocked, seen = (total[0] or 0.0), (total[1] or 0)
    plain = ["page_id", "host", "path", F.col("_fit.rule").alias("rule")]
    if blocked in (0, seen):
        rest = "block" if seen and blocked else "allow"
        return judged.select(*plain, F.coalesce("_fit.verdict", F.lit(rest)).alias("verdict"))

    statistics = by_suffix.select(
        "suffix",
        ((F.col("blocked") + blocked / seen) / (F.col("seen") + 1)).alias("suffix_blocked"),
        (F.col("seen") / seen).alias("suffix_share"),
    )

    def features(urls: DataFrame) -> DataFrame:
        joined = _lexical(urls).join(statistics, "suffix", "left")
        known = joined.fillna({"suffix_blocked": blocked / seen, "suffix_share": 0.0})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)

    sample = labelled.orderBy(F.xxhash64("url", "page_id")).limit(training_rows)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(features(sample).select("features", "label"))
    # Only the pages without a rule pay for features and trees.
    ruled = judged.where("_fit is not null").select(*plain, F.col("_fit.verdict").alias("verdict"))
    scored = model.transform(features(judged.where("_fit is null")))
    verdict = F.when(F.col("prediction") == 1, "block").otherwise("allow").alias("verdict")
    return ruled.unionByName(scored.select(*plain, verdict))
