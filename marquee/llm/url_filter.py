"""URL rules: longest listed prefix wins, found through a Bloom filter and a hash join.

A rule is a host and a path prefix in canonical form (``example.com/en/``) with a
verdict. It covers its host and all subdomains. Every URL is expanded to the
canonical prefixes that could be listed: each suffix of its host that starts at a
label, with each prefix of its path that ends in ``/`` and with the whole path. A
blocked Bloom filter over the listed entries drops almost all of them; an exact
hash join with the list removes what passed by mistake. Hosts are tested before
paths, so a URL is expanded by path only under a host that may be listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bloom import maybe_listed

# Hosts and path prefixes with their verdicts; the longest that fits a URL decides.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
UNLISTED = "allow"


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    raw = F.regexp_extract(_after_scheme(url), r"(?s)\A([^/?#]*)", 1)
    return F.coalesce(F.translate(raw, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"(?s)\A[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_suffixes(host: Column) -> Column:
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def _path_prefixes(path: Column) -> Column:
    parts = F.split(path, "/", -1)
    folders = F.transform(F.sequence(F.lit(1), F.size(parts)),
                          lambda k: F.when(k < F.size(parts), F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/")))
                          .otherwise(path))
    return F.array_distinct(folders)


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = UNLISTED) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``; other columns are ignored).

    ``rules`` has ``rule_host``, ``rule_path`` and ``verdict``. A rule path that ends in ``/``
    covers all below it, any other only that very path. URLs that no rule covers, also
    null ones and those without ``://``, get ``unlisted`` and a null rule. Repeated pages
    are judged once each; an empty table gives an empty result.
    """
    urls = (pages.select("page_id", "url").select("page_id", url_host(F.col("url")).alias("host"),
                                                  url_path(F.col("url")).alias("path")))
    listed = rules.select("rule_host", "rule_path", "verdict",
                          F.xxhash64("rule_host").alias("host_key"),
                          F.xxhash64("rule_host", "rule_path").alias("prefix_key"))
    n_rules = listed.count()
    hosts = urls.select("host", "path").distinct().select(
        "host", "path", F.explode(_host_suffixes(F.col("host"))).alias("rule_host")) \
        .withColumn("host_key", F.xxhash64("rule_host"))
    prefixes = maybe_listed(hosts, "host_key", listed, n_rules).select(
        "host", "path", "rule_host", F.explode(_path_prefixes(F.col("path"))).alias("rule_path")) \
        .withColumn("prefix_key", F.xxhash64("rule_host", "rule_path"))
    exact = (maybe_listed(prefixes, "prefix_key", listed, n_rules).drop("host_key", "prefix_key")
             .join(listed.select("rule_host", "rule_path", "verdict"), ["rule_host", "rule_path"]))
    rule = F.concat("rule_host", "rule_path")
    best = exact.groupBy("host", "path").agg(
        F.max(F.struct(F.length(rule).alias("size"), F.length("rule_host"), rule.alias("rule"),
                       F.col("verdict"))).alias("best"))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's URL by the rules above."""
    rules = spark.createDataFrame(RULES, "rule_host string, rule_path string, verdict string")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
