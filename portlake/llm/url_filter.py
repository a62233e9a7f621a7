"""Allows or blocks URLs by rules, and carries blocks over to a page's other URLs.

URLs that redirect to each other or name each other as canonical are aliases: they
form one component of the graph of such links.  A block on one URL holds for its
aliases, so that a page can't be had under another name.  A rule that fits a URL
itself comes first, and an allowed alias lifts the block from those without a rule.
"""

from __future__ import annotations

from html import unescape
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlake.llm.batches import add_columns
from portlake.operators.components import connected_components

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains, and a path's start."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of ``url``; both empty if it has no ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _longest_rule(rules: list[Rule]) -> Column:
    """The longest fitting rule of the columns host and path as (name, verdict)."""
    cases = [F.when(((F.col("host") == r.host) | F.endswith("host", F.lit(f".{r.host}")))
                    & F.startswith("path", F.lit(r.path)),
                    F.struct(F.lit(r.host + r.path).alias("name"), F.lit(r.verdict).alias("verdict")))
             for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*cases, F.lit(None).cast("struct<name:string,verdict:string>"))


def _with_rule(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    host, path = host_and_path(F.col("url"))
    return urls.withColumn("host", host).withColumn("path", path).withColumn("fits", _longest_rule(rules))


def _resolved(link: dict) -> str | None:
    """The full URL that ``href`` stands for on its page; None if it is malformed."""
    try:
        return urljoin(urljoin(link["url"], unescape(link["base"])), unescape(link["href"]))
    except ValueError:
        return None


def _plain(url: Column) -> Column:
    plain = F.regexp_replace(url, r"(?i)^https?://(www\.)?", "https://")
    for extra in (r"#.*$", r"(?<=[?&])(utm_\w+|ref)=[^&]*(&|$)", r"[?&]$", r"/$"):
        plain = F.regexp_replace(plain, extra, "")
    return plain


def canonical_links(pages: DataFrame) -> DataFrame:
    """(from_url, to_url) from each page (url, html) to the canonical URL that it names, and on to its plain form.

    Relative URLs are resolved as a browser would.  Links from or to anything that
    has no host are left out: unrelated pages would meet there.
    """
    named = (pages.filter("url like '%://%'")
             .select("url", "html", F.regexp_extract("html", _CANONICAL, 1).alias("href")).filter("href <> ''")
             .select(F.struct("url", "href", F.regexp_extract("html", _BASE, 1).alias("base")).alias("link")))
    target = F.col("target")
    return (add_columns(named, "link", {"target": "string"}, lambda: lambda links: [(_resolved(x),) for x in links])
            .filter(target.rlike("^[^/?#]+://[^/?#]"))
            .select(F.inline(F.array(F.struct(F.col("link.url").alias("from_url"), target.alias("to_url")),
                                     F.struct(target.alias("from_url"), _plain(target).alias("to_url"))))))


def plain_url_links(pages: DataFrame) -> DataFrame:
    """(from_url, to_url) from each URL of ``pages`` to its plain form, which servers redirect between.

    The plain form has https, no ``www.``, fragment, tracking parameters or final slash.
    """
    return (pages.select(F.col("url").alias("from_url"), _plain(F.col("url")).alias("to_url"))
            .filter("from_url like '%://%'"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, rule and verdict for each row of ``pages`` (page_id, url).

    ``links`` (from_url, to_url) are redirects and canonical links, of any number;
    ``rules`` is a list that is compiled into the query, so hundreds at most.  A URL
    without a rule is blocked if an alias is blocked by rule and none is allowed by
    rule, else it is allowed.  A NULL or malformed URL has an empty host and path,
    no rule and no alias.  Repeated rows are judged alike.
    """
    aliases = _with_rule(connected_components(links.select("from_url", "to_url"))
                         .withColumnRenamed("node", "url"), rules)
    blocked = (aliases.groupBy("component")
               .agg(F.max(F.col("fits.verdict") == "block").alias("block"),
                    F.max(F.col("fits.verdict") == "allow").alias("allow"))
               .filter("block and not allow").select("component"))
    blocked_urls = (aliases.filter("fits is null").join(blocked, "component", "left_semi")
                    .select("url", F.lit("block").alias("from_alias")))
    return (_with_rule(pages.select("page_id", "url"), rules).join(blocked_urls, "url", "left")
            .select("page_id", "host", "path", F.col("fits.name").alias("rule"),
                    F.coalesce("fits.verdict", "from_alias", F.lit("allow")).alias("verdict")))
