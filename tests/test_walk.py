"""The page walk, run coverage and ingest counts on small hand-made captures (all values made up)."""

import pytest
from pyspark.sql import functions as F

from dealtrail.operators.pages import late_pages, page_prefix

WALKS = {
    "all load, cap 3": ({}, 3, [1, 2, 3]),
    "page 3 fails to load": ({3: (False, True, True)}, 100, [1, 2]),
    "page 3 has no table": ({3: (True, True, False)}, 100, [1, 2]),
    "page 2 has no next button": ({2: (True, False, True)}, 100, [1, 2]),
    "page 1 fails": ({1: (False, True, True)}, 100, []),
}


@pytest.mark.parametrize("name", WALKS)
def test_walk_over_four_pages(spark, name):
    changed, cap, kept = WALKS[name]
    pages = [(7, p, *changed.get(p, (True, True, True))) for p in (1, 2, 3, 4)]
    df = spark.createDataFrame(pages, "run_id long, page_num int, load_ok boolean, has_next boolean, has_table boolean")
    assert sorted(r.page_num for r in page_prefix(df, "has_table", cap).collect()) == kept


def test_walk_stops_at_a_missing_page(spark):
    df = spark.createDataFrame([(7, p, True, True, True) for p in (1, 2, 4)],
                               "run_id long, page_num int, load_ok boolean, has_next boolean, has_table boolean")
    assert sorted(r.page_num for r in page_prefix(df).collect()) == [1, 2]


def test_late_pages_take_the_earliest_later_page(spark):
    seconds = {1: 50, 2: 10, 3: 30, 4: 20}
    df = spark.createDataFrame([(7, p, s) for p, s in seconds.items()], "run_id long, page_num int, s long").withColumn(
        "captured_at", F.timestamp_seconds("s"))
    assert {(r.page_num, r.delay_s) for r in late_pages(df).collect()} == {(1, 40.0), (3, 10.0)}


def captures(spark, mode):
    """Two neighborhoods A and B with one run each; C is listed but has no pages."""
    def cells(key):
        address, date, price, parcel = key.split()
        return ["", address, "80", date, price, parcel, "flat", "3", "1"]

    head = ["x"] * 8
    rows = [
        # neighborhood, run, page, row, key, arrow, panel status, earlier sales
        ("A", 1, 1, 1, "a1 d1 p1 g1", True, "ok", ["d0", "p0"]),
        ("A", 1, 1, 2, "a1 d0 p0 g1", True, "ok", []),
        ("A", 1, 1, 3, "a2 d2 p2 g2", False, None, None),
        ("A", 1, 2, 1, "a3 d3 p3 g3", True, "error", None),
        ("A", 1, 2, 2, "a4 d4 p4 g4", True, "ok", ["", "p5", "d6", "p6"]),
        ("B", 2, 1, 1, "a1 d1 p1 g1", True, "ok", []),
    ]
    pages = sorted({r[:3] for r in rows})
    last = {1: 2, 2: 1}
    runs = spark.createDataFrame(
        [(1, "A", "1", mode, "cells", 10, True), (2, "B", "2", mode, "cells", 20, True)],
        "run_id long, neighborhood string, area_id string, mode string, storage string, s long, first_load_ok boolean",
    ).withColumn("started_at", F.timestamp_seconds("s")).drop("s")
    page_captures = spark.createDataFrame(
        [(n, r, p, None, True, p < last[r], 0) for n, r, p in pages],
        "neighborhood string, run_id long, page_num int, html string, load_ok boolean, has_next boolean, s long",
    ).withColumn("captured_at", F.timestamp_seconds("s")).drop("s")
    row_captures = spark.createDataFrame(
        [(n, r, p, 0, ["header"] * 9, False, None) for n, r, p in pages]
        + [(n, r, p, i, cells(key), arrow, None) for n, r, p, i, key, arrow, _, _ in rows],
        "neighborhood string, run_id long, page_num int, row_idx int, cells array<string>, has_arrow boolean, error string")
    panels = spark.createDataFrame(
        [(n, r, p, i, None if tail is None else head + tail, status) for n, r, p, i, _, _, status, tail in rows if status],
        "neighborhood string, run_id long, page_num int, row_idx int, detail_cells array<string>, detail_status string")
    return runs, page_captures, row_captures, panels
