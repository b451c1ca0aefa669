"""Folders of old files, and sales that only stored pages show."""

from collections import Counter
from datetime import datetime
from hashlib import md5

import pytest

from dealtrail.plans import captured, folders, walk
from dealtrail.schema import HEBREW_HEADERS as H
from dealtrail.sources.folders import RECORDS_AT_ONCE, csv_folder
from dealtrail.sources.tables import read_table


@pytest.fixture
def folder(tmp_path):
    """Writes made-up files below a new folder and returns it."""
    def make(files):
        for name, body in files.items():
            path = tmp_path / "files" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(body.encode())
        return str(tmp_path / "files")

    return make


def test_typed_exports_keep_every_value(spark, folder, tmp_path):
    path = folder({
        "x/_a.csv": '﻿id,big,n,Note,שכונה\r\n1,1,1.5," NA\n""b""",gone\r\n\r\n-2,,2,,\r\n',
        "x/b c+%41.csv": "n,id,note,code\n3,4\n.,,x,007\n",
        "y/z/.c.csv": "big\n9223372036854775808\n", "y/only.csv": "unused,line_no\n", "y/d.CSV": "id\nno\n", "y/notes.txt": "id\nno\n", "y/empty.csv": "",
    })
    got = folders.typed_exports(spark, path, str(tmp_path / "table"))
    assert Counter((*r[:4], *(tuple(sorted(m.items())) for m in r[4:])) for r in got.collect()) == Counter([
        ("x", "_a.csv", 1, "_a", (("id", 1),), (), (("Note", ' NA\n"b"'), ("big", "1"), ("n", "1.5"))),
        ("x", "_a.csv", 2, "_a", (("id", -2),), (), (("n", "2"),)),
        ("x", "b c+%41.csv", 1, "b c+%41", (("id", 4),), (), (("n", "3"),)),
        ("x", "b c+%41.csv", 2, "b c+%41", (), (), (("code", "007"), ("n", "."), ("note", "x"))),
        ("y/z", ".c.csv", 1, ".c", (), (), (("big", "9223372036854775808"),)),
    ])
    types = dict(spark.read.parquet(str(tmp_path / "table")).dtypes)
    assert (types["id"], types["n"], types["unused"], types["line_no_"], types["note_"]) == ("bigint", "string", "bigint", "bigint", "string")


def test_a_long_file_is_numbered_through_and_an_empty_folder_has_no_rows(spark, folder, tmp_path):
    n = 2 * RECORDS_AT_ONCE + 5
    rows, _ = csv_folder(spark, folder({"long.csv": "v\n" + "".join(f"{k}\n" for k in range(1, n + 1))}))
    assert rows.filter("line_no = cast(fields['v'] as int)").count() == rows.count() == n
    (tmp_path / "none").mkdir()
    assert folders.typed_exports(spark, str(tmp_path / "none"), str(tmp_path / "table")).count() == 0


def test_recovered_deals_of_all_files(spark, folder, tmp_path):
    # Made-up files: the newest snapshot of "a" lacks a deal that an older one and an export hold.
    record = lambda address, rooms="": f'{{"{H["address"]}": "{address}", "{H["rooms"]}": "{rooms}"}}'
    path = folder({
        "s/checkpoint_a_20250101_000000_1.json": f'[{record("old", 3)}, {record("old")}]',
        "s/checkpoint_a_20250102_000000_1.json": f'{{"data": [{record("new", 2)}]}}',
        "s/checkpoint_a_20250103_000000_1.json": f'{{"data": [{record("cut")}',
        "s/other.json": "[]",
        "e/f/a.csv": f'{H["rooms"]},{H["address"]}\n4,old\n,old\n5,only\n',
    })
    times = {"checkpoint_a_20250101_000000_1.json": 1, "checkpoint_a_20250102_000000_1.json": 2, "f/a.csv": 3}
    saved_at = spark.createDataFrame([(k, datetime(2025, 1, d)) for k, d in times.items()], "file_name string, modified_at timestamp")
    got = folders.recover_old_files(spark, f"{path}/s", f"{path}/e", saved_at, str(tmp_path / "bad"))
    assert {(r.neighborhood, r.address, r.price, r.rooms, r.floor, r.files, r.first_saved.day, r.last_saved.day, r.in_newest) for r in got.collect()} == {
        ("a", "old", "", "4", None, 2, 1, 3, False), ("a", "new", "", "2", None, 1, 2, 2, True), ("a", "only", "", "5", None, 1, 3, 3, False)}
    bad = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert {(r.file_name, r.state) for r in bad} == {("checkpoint_a_20250103_000000_1.json", "unreadable"), ("other.json", "bad_name")}
