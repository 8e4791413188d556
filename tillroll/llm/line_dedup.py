"""Site-relative boilerplate: lines that stand on a large share of a site's pages are dropped.

Everything is built from DataFrame functions. The list of boilerplate lines is
small whatever the input: a site whose pages have ``n`` distinct lines on
average has at most ``n / ratio`` of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import stored

WHITE = " \t\r\x0b\f"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def boilerplate_lines(docs: DataFrame, site: str, ratio: float, min_pages: int) -> DataFrame:
    """Per site, ``common``: hashes of the non-blank lines on more than ``ratio`` of its pages.

    A line counts once per page, and must stand on ``min_pages`` pages at least:
    what stands on a single page is not repeated, however small the site. Documents
    of a site with the same text are one page: a text that was copied often
    doesn't turn its own lines into boilerplate.
    """
    hashes = F.transform(F.filter(_lines(F.col("text")), lambda x: F.trim(x, F.lit(WHITE)) != ""), lambda x: F.xxhash64(x))
    page = [F.col(site).alias("site"), F.xxhash64("text").alias("page")]
    lines = docs.select(*page, F.explode(F.array_distinct(hashes)).alias("line")).distinct()
    pages = docs.select(*page).distinct().groupBy("site").agg(F.count("*").alias("pages"))
    found = lines.groupBy("site", "line").agg(F.count("*").alias("holding")).where(F.col("holding") >= min_pages)
    return (
        found.join(pages, found["site"].eqNullSafe(pages["site"]))
        .where(F.col("holding") > ratio * F.col("pages"))
        .groupBy(found["site"])
        .agg(F.collect_list("line").alias("common"))
    )


def drop_boilerplate_lines(
    docs: DataFrame, site: str = "source", ratio: float = 0.05, min_pages: int = 2
) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``; all rows and columns stay.

    Documents with a null ``site`` form one site. A null text stays null and
    counts as a page without lines; blank lines (those of white
    space, such as a carriage return) are never boilerplate. A
    document made of boilerplate only keeps an empty text. The same ``ratio``
    holds for sites of every size; it should lie well below the share of pages
    that boilerplate has, as that share varies from site to site.
    """
    common = stored(boilerplate_lines(docs, site, ratio, min_pages), "boilerplate")
    common = common.toDF("__site", "__common")
    kept = F.filter(_lines(F.col("text")), lambda x: ~F.array_contains("__common", F.xxhash64(x)))
    text = F.when(F.col("__common").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(common, docs[site].eqNullSafe(F.col("__site")), "left")
    return joined.withColumn("text", text).select(*docs.columns)
