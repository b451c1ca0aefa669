"""Column functions and the history expansion on small hand-made rows."""

import pytest
from pyspark.sql import functions as F

from dealtrail.functions.cells import STRIP_PATTERN, cell_at, strip_text
from dealtrail.functions.fingerprint import record_hash
from dealtrail.operators.history import DATE_RULE, PAIR_RULE, explode_history


def test_strip_keeps_bidi_and_zero_width(spark):
    vals = ["  a b \t\n", "‏x‏ ", "\xa0　y ", "\x1cz\x1f", "", None, "​ q ​"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r.a for r in df.select(strip_text("s").alias("a")).collect()]
    assert got == ["a b", "‏x‏", "y", "z", "", None, "​ q ​"]
    same = df.select((strip_text("s") == F.regexp_replace("s", STRIP_PATTERN, "")).alias("eq")).collect()
    assert all(r.eq is not False for r in same)


def test_cell_at_past_end_and_null(spark):
    df = spark.createDataFrame([(["a", " b "],), (None,)], "cells array<string>")
    got = [tuple(r) for r in df.select(cell_at("cells", 1), cell_at("cells", 5)).collect()]
    assert got == [("b", ""), ("", "")]


def test_record_hash_values_and_collision(spark):
    # Made-up deal keys for the test.
    rows = [("הרצל 1", "01/02/2020", "1,000,000", "10-20-3"), ("a-b", "c", "d", "e"), ("a", "b", "c", "d-e"),
            (None, "b", "c", "d"), ("", "b", "c", "d")]
    df = spark.createDataFrame(rows, "address string, deal_date string, price string, parcel string")
    got = [r.h for r in df.select(record_hash().alias("h")).collect()]
    assert got[0] == "b468af093a86d05542dd2bc5879af32e"
    assert got[1] == got[2] == "808ba38e0edb24dff95df888c8890634"
    assert got[3] == got[4]


TAILS = [
    ([], [], []),
    (["d1", "p1", "d2", "p2"], [("d1", "p1"), ("d2", "p2")], [("d1", "p1"), ("d2", "p2")]),
    (["d1", ""], [("d1", "P")], [("d1", "P")]),
    (["d1"], [("d1", "P")], [("d1", "P")]),
    (["", "p1", "d2", "p2"], [], [("D", "p1"), ("d2", "p2")]),
    (["d1", "p1", "", "", "d3", "p3"], [("d1", "p1")], [("d1", "p1")]),
]


@pytest.mark.parametrize("tail,by_date,by_pair", TAILS)
def test_history_expansion(spark, tail, by_date, by_pair):
    cells = ["l0", "l1", "l2", "y", "pp", "f", "l6", "l7"] + tail
    df = spark.createDataFrame([(1, "D", "P", "ok", cells)],
                               "k int, deal_date string, price string, detail_status string, detail_cells array<string>")
    for rule, want in ((DATE_RULE, by_date), (PAIR_RULE, by_pair)):
        got = [(r.deal_idx, r.deal_date, r.price) for r in explode_history(df, rule).orderBy("deal_idx").collect()]
        assert got == [(0, "D", "P")] + [(i + 1, d, p) for i, (d, p) in enumerate(want)]


def test_history_needs_an_ok_panel(spark):
    df = spark.createDataFrame([(1, "D", "P", "error", None), (2, "D", "P", "ok", None)],
                               "k int, deal_date string, price string, detail_status string, detail_cells array<string>")
    assert [r.deal_idx for r in explode_history(df).collect()] == [0, 0]
