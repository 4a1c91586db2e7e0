"""Boilerplate lines of web pages, by how many pages of the same site carry them.

A line's frequency is the share of its site's pages that contain it.  Menus,
banners and footers come near 1, prose near 0.  Only line hashes are counted;
page texts meet their site's list of boilerplate hashes once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIDDEN = r"(?is)<!--.*?-->|<(script|style|head|template|noscript)\b.*?</\1\s*>"
PAGES_PER_PART = 4_000
BLOCK_TAG = r"(?i)<(?:/?(?:p|div|li|ul|ol|nav|article|section|header|footer|aside|main|h[1-6]|table|tr|td|th|pre|blockquote|form|body|html|title)|br|hr)\b[^>]*>"


def page_lines(html: Column) -> Column:
    """Visible text of a page as an array of trimmed, non-empty lines."""
    shown = F.regexp_replace(F.regexp_replace(html, HIDDEN, "\n"), BLOCK_TAG, "\n")
    lines = F.split(F.regexp_replace(shown, r"<[^>]*>", ""), r"\s*\n\s*")
    return F.filter(F.transform(lines, F.trim), lambda line: line != "")


def site_of(url: Column) -> Column:
    """Host name of an address in lower case, or null."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def remove_boilerplate_lines(
    pages: DataFrame,
    max_ratio: float = 0.1,
    min_pages: int = 3,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    pages_per_part: int = PAGES_PER_PART,
) -> DataFrame:
    """One row per page: ``page_id, site, n_lines, n_dropped, text``.

    A line goes when at least ``min_pages`` pages of its site, and more than
    ``max_ratio`` of them, contain it.  A line counts once per page however often
    it stands there; every row counts as a page, repeated rows too.  A page
    without a readable address belongs to no site and keeps all lines.  A null
    page has none.  ``text`` joins the kept lines.  Sites of more than
    ``pages_per_part`` pages are split into parts of about that size, so that no
    task gets a whole large site.
    """
    read = pages.select(F.col(id_col).alias("page_id"), site_of(F.col(url_col)).alias("site"), F.coalesce(page_lines(F.col(html_col)), F.array().cast("array<string>")).alias("lines"))
    hashes = F.transform("lines", lambda line: F.xxhash64(line))
    totals = read.where("site is not null").groupBy("site").agg(F.count("*").alias("pages"))
    carried = read.where("site is not null").select("site", F.explode(F.array_distinct(hashes)).alias("line")).groupBy("site", "line").agg(
        F.count("*").alias("carriers")).where(F.col("carriers") >= min_pages)
    # a site has at most (lines per page / max_ratio) such lines, so its list stays short
    common = carried.join(totals, "site").where(F.col("carriers") > F.col("pages") * max_ratio).groupBy("site").agg(
        F.collect_set("line").alias("common"), F.max("pages").alias("pages"))
    kept = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("common", F.xxhash64(line)), F.lit(False)))
    # each part of a large site has its own copy of the short list
    parts = F.ceil(F.col("pages") / pages_per_part)
    large = totals.where(F.col("pages") > pages_per_part).select("site", parts.alias("parts"))  # at most one row per pages_per_part pages
    common = common.select("site", "common", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    own_hash = F.xxhash64("page_id", "lines")  # pages without a site meet no list and go anywhere
    read = read.join(F.broadcast(large), "site", "left").withColumn(
        "part", F.when(F.col("site").isNull(), own_hash).otherwise(F.pmod(own_hash, F.coalesce("parts", F.lit(1)))))
    return read.join(common, ["site", "part"], "left").withColumn("kept", kept).select(
        "page_id", "site", F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.array_join("kept", "\n").alias("text"))
