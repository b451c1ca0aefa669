"""Deals of every stored run, whether its pages were kept as cells or as HTML."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealtrail.plans.collection import cells_candidates, select_runs
from dealtrail.plans.html import html_collection
from dealtrail.session import stored
from dealtrail.sources.tables import read_table


def captured_deals(spark: SparkSession, folder: str, listed: bool = False) -> DataFrame:
    """Every deal that the stored runs produce, before repeats are dropped, with ``started_at``.

    Each run is read by the rule of its own mode. ``listed`` keeps only neighborhoods of the work
    list. The result is stored, since callers use it several times and HTML is slow to parse.
    """
    runs, pages, rows, panels = (
        read_table(spark, folder, n) for n in ("capture_runs", "page_captures", "row_captures", "panel_captures"))
    if listed:
        areas = read_table(spark, folder, "areas").filter("in_work_list")
        runs = runs.join(areas, runs["neighborhood"] == areas["area_name"], "left_semi")
    from_cells = cells_candidates(select_runs(runs, storage="cells"), pages, rows, panels)
    return stored(from_cells.unionByName(html_collection(runs, pages)["candidates"]), "captured-deals")
