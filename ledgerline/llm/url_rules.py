"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A rule names a host and a path prefix.  Each URL is expanded into every expression a rule could
have for it (its host and parent domains, with each leading part of its path), no deeper than
the deepest rule.  Expressions meet rules in an equi-join on a short hash prefix; the full
digest and the rule's whole path then confirm a match, and the most specific rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .staging import staged

#: Crawl policy: verdict, host, path prefix.
CRAWL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

HASH_PREFIX = 8  # hex digits


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """A path up to and with its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder).cast("binary"), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id",
               url_column: str = "url", default: str = "allow") -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``verdict``, ``host`` and ``path``; a rule fits its host and all subdomains
    when the URL's path starts with the rule's.  The longest rule wins, block before allow
    between equals.  Without a fitting rule, ``rule`` is null and the verdict ``default``.  A null
    URL, or one without ``://``, has an empty host and path, which no rule with a host fits.
    """
    labels, parts = F.split("host", r"\."), F.split("path", "/")
    rules = (rules.select("verdict", "host", "path").distinct()
             .withColumn("digest", _digest(F.col("host"), _folder(F.col("path")))))
    deep = rules.agg(F.max(F.size(labels)), F.max(F.size(parts))).first()
    most_labels, most_parts = deep[0] or 1, deep[1] or 1
    rules = rules.select(F.substring("digest", 1, HASH_PREFIX).alias("short"),
                         F.col("digest").alias("rule_digest"), F.col("path").alias("rule_path"),
                         F.concat("host", "path").alias("rule"), F.col("verdict").alias("rule_verdict"))
    urls = staged(pages.select(F.col(id_column).alias("id"), url_host(F.col(url_column)).alias("host"),
                               url_path(F.col(url_column)).alias("path")), "page-urls")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))),
                        lambda n: F.array_join(F.slice(labels, -n, n), "."))
    # The first n pieces of a path, joined and closed by a slash, are its leading folders;
    # none of them is the rule path without any slash.
    folders = F.transform(F.sequence(F.lit(0), F.least(F.size(parts), F.lit(most_parts)) - 1),
                          lambda n: F.when(n == 0, "").otherwise(
                              F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/"))))
    expanded = (urls.distinct()
                .withColumn("suffix", F.explode(hosts))
                .withColumn("folder", F.explode(folders))
                .withColumn("digest", _digest(F.col("suffix"), F.col("folder")))
                .withColumn("short", F.substring("digest", 1, HASH_PREFIX)))
    fits = (F.col("digest") == F.col("rule_digest")) & F.startswith("path", F.col("rule_path"))
    best = F.max(F.struct(F.length("rule").alias("length"), (F.col("rule_verdict") == "block").alias("block"),
                          F.col("rule"), F.col("rule_verdict").alias("verdict")))
    decided = (expanded.join(rules, "short").where(fits)
               .groupBy("id", "host", "path").agg(best.alias("best"))
               .select(F.col("id").alias("_id"), F.col("host").alias("_host"),
                       F.col("path").alias("_path"), "best"))
    same = (F.col("id").eqNullSafe(F.col("_id")) & (F.col("host") == F.col("_host"))
            & (F.col("path") == F.col("_path")))
    return (urls.join(decided, same, "left")
            .select("id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the crawl policy allows each page's URL, and by which rule."""
    rules = spark.createDataFrame(CRAWL_RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, sf_dir, "pages"), rules).withColumnRenamed("id", "page_id")


#: Expected rows of :func:`page_verdicts`.
PAGE_VERDICTS_SQL = r"""
WITH urls AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages),
rules(verdict, rule_host, rule_path) AS (
  VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
         ('block', 'net', '/es/'), ('block', 'net', '/fr/'))
SELECT page_id, host, path,
       (SELECT max_by(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
        WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)) AS rule,
       coalesce((SELECT max_by(verdict, length(rule_host || rule_path)) FROM rules
        WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)), 'allow') AS verdict
FROM urls
"""
