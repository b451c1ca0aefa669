"""Writers: exports read back exactly, only present neighborhoods are replaced, snapshots restore."""

import csv
import io
import os
from collections import Counter
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import functions as F

from dealtrail.operators.dedup import dedup_by_key
from dealtrail.plans import exports, worklist
from dealtrail.schema import  RECORD_FIELDS
from dealtrail.sinks.csv_export import CsvFolder
from dealtrail.sinks.snapshots import restore_written, write_snapshots
from dealtrail.sources.tables import read_table
from tests.conftest import assert_same_rows, duck, rows_of_spark


def plain_read(path):
    """(neighborhood, fields...) of every record in all CSV files under ``path``, and the files' bytes."""
    rows, content = Counter(), {}
    for folder, _, names in os.walk(path):
        for n in names:
            if n.endswith(".csv"):
                content[f"{folder}/{n}"] = open(f"{folder}/{n}", "rb").read()
                text = content[f"{folder}/{n}"].decode()
                assert text.startswith("\ufeffכתובת,")
                rows.update((unquote(folder.rpartition("neighborhood=")[2]), *r) for r in list(csv.reader(io.StringIO(text, newline="")))[1:])
    return rows, content


def test_only_present_neighborhoods_replaced(spark, sf01, tmp_path):
    out = CsvFolder(spark, str(tmp_path))
    deals = dedup_by_key(read_table(spark, sf01, "deal_store"))
    out.write_neighborhoods(deals)
    before, files = plain_read(out.path)
    assert before.total() == deals.count() and len(files) == deals.select("neighborhood").distinct().count()
    one = deals.orderBy("neighborhood").first().neighborhood
    out.write_neighborhoods(deals.filter(F.col("neighborhood") == one).limit(1))
    after, left = plain_read(out.path)
    assert sum(n for r, n in after.items() if r[0] == one) == 1
    assert {r: n for r, n in after.items() if r[0] != one} == {r: n for r, n in before.items() if r[0] != one}
    assert set(left.items()) - set(files.items()) == {x for x in left.items() if one in unquote(x[0])}


def test_snapshot_build_restores_rows(spark, sf01, tmp_path):
    store = read_table(spark, sf01, "deal_store")
    path = str(tmp_path / "s")
    manifest = write_snapshots(store, path, 3, datetime(2026, 1, 2, 3, 4, 5)).collect()
    want = {r.neighborhood: r["count"] for r in store.groupBy("neighborhood").count().collect()}
    assert {m.neighborhood: m.record_count for m in manifest} == want
    assert all(m.file_name.endswith("_20260102_030405_3.json") for m in manifest)
    restored = restore_written(spark, path)
    assert rows_of_spark(restored.select("neighborhood", *RECORD_FIELDS)) == rows_of_spark(
        store.select("neighborhood", *RECORD_FIELDS)
    )
    positions = restored.groupBy("neighborhood").agg(F.min("pos").alias("a"), F.max("pos").alias("b"), F.count(F.lit(1)).alias("n"))
    assert all(r.a == 0 and r.b == r.n - 1 for r in positions.collect())


def test_source_locator(spark, sf01):
    assert_same_rows(worklist.source_locator_job(spark, sf01), duck(sf01), worklist.SOURCE_LOCATOR_SQL)
