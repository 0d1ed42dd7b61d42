"""Drop boilerplate lines: those found on a large share of a site's pages.

A page's lines are the texts between its block elements. A line is boilerplate on a host
if more than ``ratio`` of the host's pages hold it (menus, footers, notices). Pages with the
same lines count as one, so an article stored under many addresses keeps its text. Hosts with few pages say nothing about what is usual there, so a line must
also be on ``least_pages`` pages. Everything is built-in column expressions.

A host has few boilerplate lines however many pages it has: with an average of n
lines a page, at most n / ratio lines can exceed the ratio. They travel as one short
list per host, and pages are never taken apart and put together again.

Rows without a page or an address: a null page has no lines and stays null; pages whose
address names no host form one site.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.workspace import materialize

_UNSEEN = r"(?is)<(script|style|template)\b.*?</\1\s*>|<!--.*?-->"
_BREAKS = r"(?i)</?(?:p|div|li|ul|ol|br|hr|h[1-6]|tr|td|th|table|nav|header|footer|article|section|aside|main|title|head|body|html|form|option|blockquote|pre)\b[^>]*>"
_TAGS = "<[^>]*>"


def host(url: Column) -> Column:
    """The host of an address in small letters; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def page_lines(html: Column) -> Column:
    """The visible lines of a page: trimmed, without empty ones, in order; null for a null page."""
    text = F.regexp_replace(F.regexp_replace(html, _UNSEEN, "\n"), _BREAKS, "\n")
    lines = F.split(F.regexp_replace(text, _TAGS, ""), "[\r\n]+")
    return F.filter(F.transform(lines, lambda line: F.trim(F.regexp_replace(line, r"\s+", " "))), lambda line: line != "")


def boilerplate(lines: DataFrame, ratio: float = 0.05, least_pages: int = 5) -> DataFrame:
    """``site`` and the hashes of its boilerplate lines; ``lines`` has ``site`` and an array ``lines``."""
    hashes = F.array_sort(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line))))
    # Written, as both counts below would take all pages apart again.
    different = materialize(lines.select("site", hashes.alias("lines")).distinct(), "page-lines")
    pages = different.groupBy("site").agg(F.count("*").alias("pages"))
    holding = (
        different.select("site", F.explode("lines").alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("holding"))
        .where(F.col("holding") >= least_pages)
    )
    return (
        holding.join(pages, "site")
        .where(F.col("holding") > ratio * F.col("pages"))
        .groupBy("site")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(
    pages: DataFrame, url: str = "url", html: str = "html", ratio: float = 0.05, least_pages: int = 5
) -> DataFrame:
    """Add ``clean_text`` (the remaining lines), ``lines_kept`` and ``lines_dropped`` to each page.

    Existing columns of these names are replaced. Every page stays, even if no line does.
    """
    added = ["clean_text", "lines_kept", "lines_dropped"]
    own = [c for c in pages.columns if c not in added]
    lined = pages.select(host(F.col(url)).alias("site"), page_lines(F.col(html)).alias("lines"), F.struct(*own).alias("page"))
    found = boilerplate(lined.select("site", "lines"), ratio, least_pages)
    usual = F.coalesce("boilerplate", F.array().cast("array<bigint>"))
    left = F.filter("lines", lambda line: ~F.array_contains(usual, F.xxhash64(line)))
    return (
        lined.join(found, "site", "left")
        .select("page", "lines", left.alias("left"))
        .select(
            "page.*",
            F.when(F.col("lines").isNotNull(), F.array_join("left", "\n")).alias("clean_text"),
            F.coalesce(F.size("left"), F.lit(0)).alias("lines_kept"),
            F.coalesce(F.size("lines") - F.size("left"), F.lit(0)).alias("lines_dropped"),
        )
    )
