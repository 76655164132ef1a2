"""URL filters: block and allow rules, carried over redirects and canonical links.

A rule names a host and a path prefix; it fits the host and its subdomains, and the longest fitting
rule decides. Pages that no rule fits take part in redirect equivalence: addresses joined by a
canonical link or a refresh redirect form one component, and a block on any address of a component
blocks its aliases, unless a rule allows one of them explicitly. All other pages are allowed.

Defined results: a NULL address, or one without ``://``, has an empty host and path and is allowed;
repeated rows get equal verdicts; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.llm.components import connected_components
from desklake.llm.stored import Stored, join_hot
from desklake.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = [UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/"),
         UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/")]


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """After the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address_of(url: Column) -> Column:
    """One name for the spellings of an address: no scheme, ``www.``, fragment, tracking parameter or
    closing slash."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*\?([^#]*)", 1)
    query = F.array_join(F.filter(F.split(query, "&"), lambda p: ~p.rlike("^(utm_[a-z]+|gclid|fbclid|ref)=")), "&")
    return F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", ""),
                    F.lit("?"), query)


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct ``rule, verdict``; NULL if none does.

    The rules are compiled into one expression, so their number should stay in the thousands.
    """
    def fits(r: UrlRule) -> Column:
        return ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)

    chain = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        chain = F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(chain)
    return chain


def resolved(target: Column, url: Column) -> Column:
    """Absolute address of a link on the page ``url``; NULL if it has none, as for ``mailto:``."""
    site = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/?#]*://[^/?#]*", 0)
    folder = F.regexp_extract(path_of(url), r"^/(.*/)?", 1)
    steps = F.split(F.concat(folder, F.regexp_extract(target, r"^[^?#]*", 0)), "/")
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda done, s: F.when(s == ".", done).when(
        s == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(F.concat(done, F.array(s))))
    below = F.concat(site, F.lit("/"), F.array_join(walked, "/"), F.regexp_extract(target, r"[?#].*$", 0))
    return (F.when(target.startswith("//"), F.concat(F.lit("http:"), target)).when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") | (site == ""), None).when(target.startswith("/"), F.concat(site, target))
            .when(target.rlike("^[?#]"), F.concat(site, path_of(url), target)).otherwise(below))


def declared_targets(html: Column, url: Column) -> Column:
    """Absolute addresses that a page's canonical links and refresh redirects name."""
    html = F.coalesce(html, F.lit(""))
    named = lambda tag, link: F.transform(F.regexp_extract_all(html, F.lit(tag), 0), lambda t: F.regexp_extract(t, link, 1))
    canonical = named(r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)")
    refresh = named(r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)")
    found = F.filter(F.concat(canonical, refresh), lambda t: t != "")
    return F.filter(F.transform(found, lambda t: resolved(t, url)), lambda t: t.isNotNull())


def judge_urls(pages: DataFrame, rules: list[UrlRule], tables: Stored, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, component`` of every page (``page_id, url, html``).

    ``redirects`` may add links from a crawl log (columns ``source, target``, full addresses). Only
    addresses are shuffled, never page contents.
    """
    url = F.col("url")
    slim = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("address"),
                        declared_targets(F.col("html"), url).alias("targets"))
    fit = fitting_rule(F.col("host"), F.col("path"), rules)
    slim = tables.keep(slim.select("page_id", "host", "path", "address", "targets", fit.alias("fit"))
                       .select("*", "fit.rule", "fit.verdict").drop("fit"))
    links = slim.select(F.col("address").alias("source"), F.explode("targets").alias("target")).withColumn("target", address_of(F.col("target")))
    if redirects is not None:
        links = links.unionByName(redirects.select(address_of(F.col("source")).alias("source"),
                                                   address_of(F.col("target")).alias("target")))
    component = tables.keep(connected_components(links, tables).withColumnRenamed("node", "address"))
    decided = (slim.where("verdict IS NOT NULL").groupBy("address")
               .agg(F.bool_or(F.col("verdict") == "allow").alias("allowed"), F.bool_or(F.col("verdict") == "block").alias("blocked")))
    group = F.coalesce("component", "address")
    by_group = (decided.join(component, "address", "left").groupBy(group.alias("component"))
                .agg(F.bool_or("allowed").alias("allowed"), F.bool_or("blocked").alias("blocked")))
    placed = (join_hot(slim.where("host != ''"), component, ["address"], "left").withColumn("component", group)
              .unionByName(slim.where("host = ''").withColumn("component", F.lit(None).cast("string"))))
    inherited = F.when(F.col("blocked") & ~F.col("allowed"), "block").otherwise("allow")
    return join_hot(placed, by_group, ["component"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", inherited).alias("verdict"), "component")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every page's address."""
    return judge_urls(read_table(spark, folder, "pages"), RULES, Stored(spark, "url_filters"))
