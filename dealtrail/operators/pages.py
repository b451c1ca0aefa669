"""Result pages of a capture run and the walk a browser would have made over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealtrail.schema import MAX_PAGES

# A class attribute whose value holds the token ``mainTable`` (not ``mainTable__row``).
MAIN_TABLE_PATTERN = r"""\s(?i:class)\s*=\s*(?:"(?:[^"]*\s)?mainTable(?:\s[^"]*)?"|'(?:[^']*\s)?mainTable(?:\s[^']*)?'|mainTable(?=[\s>]))"""


def has_main_table(html: Column | str) -> Column:
    """True when the page HTML holds an element of class ``mainTable``; false for NULL."""
    h = F.col(html) if isinstance(html, str) else html
    return F.coalesce(h.rlike(MAIN_TABLE_PATTERN), F.lit(False))


def page_scan(page_captures: DataFrame) -> DataFrame:
    """One row per distinct (run_id, page_num).

    A page stored twice counts once: ``load_ok`` and ``has_next`` are true only when true in every
    copy, ``captured_at`` is the earliest copy, ``has_html`` is true when any copy holds HTML and
    ``has_table`` when any copy's HTML holds the result table.
    """
    return page_captures.groupBy("run_id", "page_num").agg(
        F.min("neighborhood").alias("neighborhood"),
        F.bool_and("load_ok").alias("load_ok"),
        F.bool_and("has_next").alias("has_next"),
        F.min("captured_at").alias("captured_at"),
        F.bool_or(F.col("html").isNotNull()).alias("has_html"),
        F.bool_or(has_main_table("html")).alias("html_table"),
        F.count(F.lit(1)).alias("copies"),
    )


def page_cap(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Pages 1 to ``max_pages`` of each run; later pages are dropped silently."""
    return pages.filter(F.col("page_num") <= max_pages)


def page_prefix(pages: DataFrame, has_table: Column | str = "has_table", max_pages: int = MAX_PAGES) -> DataFrame:
    """Pages a browser walk would have reached, from distinct pages of each run.

    Page p is kept when p <= ``max_pages``, pages 1..p all exist, all loaded and hold a table, and
    every page before p has a next button. The walk stops before the first failed, missing or
    tableless page and after the first page without a next button. The window is per run, whose
    page count is bounded by the registry's pagination.
    """
    table = F.col(has_table) if isinstance(has_table, str) else has_table
    by_page = Window.partitionBy("run_id").orderBy("page_num")
    upto = by_page.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_page.rowsBetween(Window.unboundedPreceding, -1)
    good = (F.col("page_num") == F.row_number().over(by_page)) & F.col("load_ok") & table
    return (
        page_cap(pages, max_pages)
        .withColumn("_good", good)
        .withColumn("_reached", F.bool_and("_good").over(upto)
                    & F.coalesce(F.bool_and("has_next").over(before), F.lit(True)))
        .filter("_reached")
        .drop("_good", "_reached")
    )


def late_pages(page_captures: DataFrame) -> DataFrame:
    """Stored pages captured after some later page of the same run, with the greatest delay in seconds."""
    # From the last page backwards, the earliest time so far is a running minimum.
    later = Window.partitionBy("run_id").orderBy(F.desc("page_num")).rangeBetween(Window.unboundedPreceding, -1)
    micros = F.unix_micros("captured_at")
    return (
        page_captures.select("run_id", "page_num", micros.alias("_t"))
        .withColumn("_first_later", F.min("_t").over(later))
        .filter(F.col("_first_later") < F.col("_t"))
        .groupBy("run_id", "page_num")
        .agg((F.max(F.col("_t") - F.col("_first_later")) / 1e6).alias("delay_s"))
    )
