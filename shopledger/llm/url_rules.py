"""Block and allow rules for URLs that also reach a blocked page's aliases.

A rule such as ``example.com/de/`` fits its host and all subdomains where the
path starts with the rule's; the longest fitting rule decides.  URLs joined by
redirects and canonical links name one page.  A URL without a rule of its own
is blocked if a URL of the same page is blocked and none is allowed.
"""

from __future__ import annotations

import html as markup
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopledger.llm.common import free_name, stored, table
from shopledger.llm.components import connected_components

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: The rules for crawled pages.
PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

TAG = r"(?is)<(?:link|meta)\b[^>]*>"
CANONICAL = r"""(?is)\brel\s*=\s*["']?canonical\b"""
HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)\bhttp-equiv\s*=\s*["']?refresh\b"""
REFRESH_URL = r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (capitals lower-cased) and path of ``url``; both empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), CAPITALS, CAPITALS.lower()), part(2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, else NULL."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        of_host = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(of_host & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def full_url(url: str | None, target: str) -> str | None:
    """``target`` as written in the markup of the page at ``url``, as a full URL; None if there is none."""
    try:
        return None if url is None else urljoin(url, markup.unescape(target))
    except ValueError:  # such as an unclosed bracket in the host
        return None


@F.pandas_udf(StringType())
def full_target(urls: pd.Series, targets: pd.Series) -> pd.Series:
    return urls.combine(targets, full_url)


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(url, target) of every canonical link and redirect in the pages' markup.
    Relative targets are resolved against the page's URL."""
    tag = F.explode(F.regexp_extract_all(html, F.lit(TAG), F.lit(0)))
    target = F.when(F.col("tag").rlike(CANONICAL), F.regexp_extract("tag", HREF, 1)).when(
        F.col("tag").rlike(REFRESH), F.regexp_extract("tag", REFRESH_URL, 1)
    )
    links = pages.select(F.col(url).alias("url"), tag.alias("tag")).select("url", target.alias("target")).where("target != ''")
    return links.select("url", full_target("url", "target").alias("target"))


def page_name(url: Column) -> Column:
    """One spelling for all URLs that ask a server for the same page: scheme and
    host in lower case, no default port, ``/`` for an empty path, and no fragment,
    which is a place in the page.  Text without ``://`` only loses its fragment."""
    part = lambda group: F.regexp_extract(url, r"(?s)^([^:/?#]+)://([^/?#]*)([^#]*)", group)
    start = F.lower(F.concat(part(1), F.lit("://"), part(2)))
    start = F.regexp_replace(start, r"^(http://.*):(?:80)?$|^(https://.*):(?:443)?$", "$1$2")
    slash = F.when(part(3).startswith("/"), "").otherwise("/")
    return F.when(part(1) != "", F.concat(start, slash, part(3))).otherwise(F.substring_index(url, "#", 1))


def judge_urls(urls: DataFrame, links: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """``urls`` with the columns host, path, rule and verdict, in place of any
    that it has under these names.

    ``links`` (url, target) are redirects and canonical links.  A NULL or
    malformed URL has no host and is allowed.  Repeated rows are judged alike.
    Without any links the rules alone decide; an empty table stays empty.
    """
    own = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    ends = links.select(page_name(F.col("url")).alias("a"), page_name(F.col("target")).alias("b"))
    aliases = stored(connected_components(ends), "url-aliases")
    ruled = aliases.withColumn("verdict", F.create_map(*(F.lit(x) for r in rules.items() for x in r))[longest_rule(*host_and_path(F.col("node")), rules)])
    blocked = (
        ruled.groupBy("component")
        .agg((F.max(F.col("verdict") == "block") & ~F.coalesce(F.max(F.col("verdict") == "allow"), F.lit(False))).alias("blocked"))
        .where("blocked")
    )
    by_alias = stored(aliases.join(blocked, "component").select("node"), "blocked-aliases")
    alias, hit = free_name(urls, "alias"), free_name(urls, "blocked")
    host, path = host_and_path(F.col(url))
    rule = longest_rule(host, path, rules)
    of_rule = F.create_map(*(F.lit(x) for r in rules.items() for x in r))[rule]
    return (
        urls.withColumn(alias, page_name(F.col(url)))
        .join(by_alias.select(F.col("node").alias(alias), F.lit("block").alias(hit)), alias, "left")
        .select(*(f"`{c}`" for c in own), host.alias("host"), path.alias("path"), rule.alias("rule"), F.coalesce(of_rule, F.col(hit), F.lit("allow")).alias("verdict"))
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    pages = table(spark, data_dir, "pages")
    return judge_urls(pages.select("page_id", "url"), page_links(pages), PAGE_RULES).drop("url")
