"""Jobs over captured pages: distinct pages, the page cap, the browser-walk prefix and run coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.operators.pages import late_pages, page_cap, page_prefix, page_scan
from dealtrail.schema import MAX_PAGES
from dealtrail.sources.tables import read_table


def page_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct captured page, with whether it loaded, links onward and holds HTML."""
    return page_scan(read_table(spark, folder, "page_captures")).select(
        "run_id", "page_num", "neighborhood", "load_ok", "has_next", "captured_at", "has_html", "copies"
    )


def page_cap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pages 1 to 100 of each run."""
    pages = read_table(spark, folder, "page_captures").select("run_id", "page_num").distinct()
    return page_cap(pages)


def pages_with_tables(capture_runs: DataFrame, page_captures: DataFrame, row_captures: DataFrame) -> DataFrame:
    """Distinct pages of every run with ``has_table``.

    A page of a cell run has a table when it has rows in ``row_captures``; a page of an HTML run
    when its HTML holds an element of class ``mainTable``.
    """
    with_rows = row_captures.select("run_id", "page_num").distinct().withColumn("_rows", F.lit(True))
    runs = capture_runs.select("run_id", "storage")
    table = F.when(F.col("storage") == "cells", F.coalesce("_rows", F.lit(False))).otherwise(F.col("html_table"))
    return (
        page_scan(page_captures)
        .join(runs, "run_id")
        .join(with_rows, ["run_id", "page_num"], "left")
        .withColumn("has_table", table)
        .drop("_rows")
    )


def page_prefix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pages a browser walk over each run would have reached."""
    pages = pages_with_tables(
        read_table(spark, folder, "capture_runs"), read_table(spark, folder, "page_captures"),
        read_table(spark, folder, "row_captures"),
    )
    return page_prefix(pages).select("run_id", "page_num")


def run_coverage(capture_runs: DataFrame, pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per run: pages stored, pages kept by the walk and why the walk stopped."""
    kept = page_prefix(pages, "has_table", max_pages).groupBy("run_id").agg(F.count(F.lit(1)).alias("kept"))
    per_run = pages.join(kept, "run_id", "left").withColumn("kept", F.coalesce("kept", F.lit(0)))
    p, k = F.col("page_num"), F.col("kept")
    stats = per_run.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("stored"),
        F.max("kept").alias("kept"),
        F.bool_or(p == k + 1).alias("after_exists"),
        F.bool_or((p == k + 1) & ~F.col("load_ok")).alias("after_failed"),
        F.bool_or((p == k + 1) & F.col("load_ok") & ~F.col("has_table")).alias("after_no_table"),
        F.bool_or((p == k) & ~F.col("has_next")).alias("last_no_next"),
        F.bool_or(p > k).alias("more"),
        F.bool_or(p == max_pages + 1).alias("beyond_cap"),
    )
    out = capture_runs.select("run_id", "neighborhood", "first_load_ok").join(stats, "run_id", "left")
    stop = (
        F.when(~F.col("first_load_ok"), "first_load")
        .when((F.col("kept") == max_pages) & F.col("beyond_cap"), "cap")
        .when(F.col("after_failed"), "load")
        .when(F.col("after_no_table"), "no_table")
        .when(F.col("last_no_next") & F.col("more"), "no_next")
        .otherwise("end")
    )
    return out.select(
        "run_id", "neighborhood",
        F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
        F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
        stop.alias("stop"),
    )


def run_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture run: pages stored, pages kept and the reason the walk stopped."""
    runs = read_table(spark, folder, "capture_runs")
    pages = pages_with_tables(runs, read_table(spark, folder, "page_captures"), read_table(spark, folder, "row_captures"))
    return run_coverage(runs, pages)


def late_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pages captured after a later page of the same run, with the delay in seconds."""
    return late_pages(read_table(spark, folder, "page_captures"))

