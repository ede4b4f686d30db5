"""Allowing or blocking pages by URL: site rules, then a list of exact URLs.

A site rule names a host and the start of a path. Where none fits, the page is
looked up in a list of canonical URLs. The list may be long, so a blocked Bloom
filter of it, whose size has a fixed limit, first lets most pages pass without
a shuffle; only possible hits are joined with the list itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import bloom
from fleetscope.llm.texts import table

#: Site rules: verdict, and host with the start of the path.
SITE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Parts of a host name that mark the site as gambling, pharmacy or similar spam.
SPAM_HOST_PARTS = ("casino", "free-bets", "cheap-pills", "xxx", "poker", "viagra")

#: Query parameters that say how a visitor came, not which page is meant.
TRACKING = "utm_[a-z]+|ref|fbclid|gclid"


def url_part(url: Column, group: int) -> Column:
    """Host (1), path (2) or query (3) of a URL; empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?", group)
    return F.coalesce(found, F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def canonical(url: Column) -> Column:
    """The URL without scheme, ``www.`` or ``m.``, tracking, fragment or last slash."""
    host = F.regexp_replace(ascii_lower(url_part(url, 1)), r"^(www|m)\.|:(80|443)$", "")
    path = F.regexp_replace(url_part(url, 2), "/+$", "")
    kept = F.filter(
        F.split(url_part(url, 3), "&"), lambda p: (p != "") & ~p.rlike(f"^({TRACKING})(=|$)")
    )
    query = F.array_join(F.array_sort(kept), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def site_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, else null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + rest)
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, value).otherwise(chosen)
    return chosen


def judge_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: tuple[tuple[str, str], ...] = SITE_RULES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``listed`` has a column ``url``; a page that no rule fits is blocked when
    its canonical URL equals that of a listed one, and else allowed. A null URL
    or one without ``://`` has an empty host and path and is allowed. Nulls and
    repeats in the list change nothing, repeated pages keep their rows, and
    other columns are not read.
    """
    entries = (
        listed.select(canonical(F.col("url")).alias("key"))
        .where("key <> ''")
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    listed_blocks = bloom.build(entries, "key")
    host, path = ascii_lower(url_part(F.col(url_col), 1)), url_part(F.col(url_col), 2)
    pages = pages.select(
        F.col(id_col), host.alias("host"), path.alias("path"), canonical(F.col(url_col)).alias("key")
    ).withColumn("site", site_rule(F.col("host"), F.col("path"), rules))
    probed = bloom.with_block(pages, "key").join(F.broadcast(listed_blocks), "_block", "left")
    possible = F.col("site").isNull() & F.expr(bloom.POSSIBLE)
    unlisted = probed.where(~possible).withColumn("listed", F.lit(None).cast("boolean"))
    checked = probed.where(possible).join(entries, "key", "left")
    verdict = F.coalesce("site.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return unlisted.unionByName(checked).select(
        id_col, "host", "path", F.col("site.rule").alias("rule"), verdict.alias("verdict")
    )


def spam_urls(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """The URLs of crawled pages whose host name marks the site as spam."""
    host = ascii_lower(url_part(F.col(url_col), 1))
    return pages.where(host.rlike("|".join(SPAM_HOST_PARTS))).select(F.col(url_col).alias("url"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled page judged by site rules and the list of spam URLs."""
    pages = table(spark, folder, "pages")
    return judge_urls(pages, spam_urls(pages))
