"""Collection: captured runs to first-wins unique deals with their sale history.

The plan for stored cell runs is

    runs -> distinct pages -> browser-walk prefix -> usable expandable rows -> attach panel
         -> name fields -> expand history -> fingerprint -> first per (neighborhood, hash)

Pages and rows are deduplicated by key (copies are identical), the prefix is a window per run,
the panel is a join by row key, and the final dedup is a window partitioned by
(neighborhood, record_hash), so a hot neighborhood spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.functions.fingerprint import record_hash
from dealtrail.operators.dedup import dedup_by_hash
from dealtrail.operators.history import explode_history, history_rule_for_mode
from dealtrail.operators.listing import (
    attach_details,
    distinct_rows,
    project_listing,
    require_expandable,
    with_detail_fields,
)
from dealtrail.operators.pages import page_prefix, page_scan
from dealtrail.schema import KEY_FIELDS, MAX_PAGES, RECORD_FIELDS, ROW_KEY
from dealtrail.sources.tables import read_table

# First-wins order of a collection: earlier runs first, then arrival order within a run.
COLLECTION_ORDER = ["started_at", "run_id", "page_num", "row_idx", "deal_idx"]

DEAL_COLUMNS = ["neighborhood", "record_hash", *RECORD_FIELDS, "run_id", "page_num", "row_idx", "deal_idx"]


def select_runs(
    capture_runs: DataFrame,
    areas: DataFrame | None = None,
    mode: str | None = None,
    storage: str | None = "cells",
) -> DataFrame:
    """Capture runs of one mode and storage; with ``areas``, only neighborhoods on the work list.

    Adds ``rule``, the history rule of the run's mode.
    """
    runs = capture_runs
    if mode is not None:
        runs = runs.filter(F.col("mode") == mode)
    if storage is not None:
        runs = runs.filter(F.col("storage") == storage)
    if areas is not None:
        listed = areas.filter("in_work_list").select(F.col("area_name").alias("neighborhood"))
        runs = runs.join(listed, "neighborhood", "left_semi")
    return runs.select(
        "run_id", "neighborhood", "started_at", "mode", "storage", "first_load_ok",
        history_rule_for_mode("mode").alias("rule"),
    )


def cells_pages(runs: DataFrame, page_captures: DataFrame, row_captures: DataFrame) -> DataFrame:
    """Distinct pages of cell runs with ``has_table``: the page has rows in ``row_captures``."""
    ids = runs.select("run_id")
    pages = page_scan(page_captures.join(ids, "run_id", "left_semi"))
    with_rows = (
        row_captures.join(ids, "run_id", "left_semi")
        .select("run_id", "page_num").distinct()
        .withColumn("_rows", F.lit(True))
    )
    return (
        pages.join(with_rows, ["run_id", "page_num"], "left")
        .withColumn("has_table", F.coalesce("_rows", F.lit(False)))
        .drop("_rows")
    )


def kept_cells_pages(
    runs: DataFrame, page_captures: DataFrame, row_captures: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """(run_id, page_num) of the pages a browser walk over each cell run would have read."""
    return page_prefix(cells_pages(runs, page_captures, row_captures), "has_table", max_pages).select(
        "run_id", "page_num"
    )


def deals_from_listings(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Candidate deals from listing rows that carry ``cells``, ``detail_status`` and ``detail_cells``.

    The run supplies the neighborhood, start time and history rule. Output has the deal columns
    plus ``started_at``.
    """
    named = project_listing(listings, keep=[*ROW_KEY, "detail_status", "detail_cells"])
    with_run = named.join(runs.select("run_id", "neighborhood", "started_at", "rule"), "run_id")
    deals = explode_history(with_detail_fields(with_run), rule=F.col("rule"))
    return deals.withColumn("record_hash", record_hash(*KEY_FIELDS)).select(*DEAL_COLUMNS, "started_at")


def cells_candidates(
    runs: DataFrame,
    page_captures: DataFrame,
    row_captures: DataFrame,
    panel_captures: DataFrame,
    max_pages: int = MAX_PAGES,
    kept: DataFrame | None = None,
) -> DataFrame:
    """Every deal a collection over stored cell runs produces, before dedup.

    ``kept`` may pass in the walk's kept pages when the caller already computed them.
    """
    if kept is None:
        kept = kept_cells_pages(runs, page_captures, row_captures, max_pages)
    rows = distinct_rows(
        require_expandable(row_captures.join(kept, ["run_id", "page_num"], "left_semi"))
    ).select(*ROW_KEY, "cells")
    panels = panel_captures.join(kept, ["run_id", "page_num"], "left_semi")
    return deals_from_listings(attach_details(rows, panels), runs)


def first_wins(candidates: DataFrame) -> DataFrame:
    """First candidate per (neighborhood, record_hash) in collection order."""
    return dedup_by_hash(candidates, COLLECTION_ORDER)


def collect_cells(
    capture_runs: DataFrame,
    areas: DataFrame | None,
    page_captures: DataFrame,
    row_captures: DataFrame,
    panel_captures: DataFrame,
    mode: str | None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Unique deals of a collection over stored cell runs of ``mode`` (all modes when None)."""
    runs = select_runs(capture_runs, areas, mode=mode, storage="cells")
    return first_wins(cells_candidates(runs, page_captures, row_captures, panel_captures, max_pages))


def _collect(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    tables = [read_table(spark, folder, n) for n in ("capture_runs", "areas", "page_captures", "row_captures", "panel_captures")]
    return collect_cells(*tables, mode=mode).select(*DEAL_COLUMNS)


def collect_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Id-mode collection of the listed neighborhoods: unique deals with history, first wins."""
    return _collect(spark, folder, "id")


def collect_by_search(spark: SparkSession, folder: str) -> DataFrame:
    """Search-mode collection: as by id, but history stops only at a pair with date and price empty."""
    return _collect(spark, folder, "search")
