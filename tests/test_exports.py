"""Export-file jobs checked against a direct reading of the same bodies with Python's csv module."""

import csv
import io
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from dealtrail.plans import exports
from tests.conftest import rows_of_spark

NB = "שכונה"


@pytest.fixture(scope="module")
def parsed(sf01):
    out = {}
    for r in pq.read_table(f"{sf01}/export_files.parquet").to_pylist():
        if not r["file_path"].endswith(".csv"):
            continue
        body = r["body"][1:] if r["body"].startswith("﻿") else r["body"]
        recs = [x for x in csv.reader(io.StringIO(body, newline="")) if x]
        out[r["file_path"]] = recs
    return out


def test_csv_dir_scan(spark, sf01, parsed):
    want = Counter()
    for path, recs in parsed.items():
        hdr = recs[0]
        for i, rec in enumerate(recs[1:], start=1):
            fields = {h: (rec[j] if j < len(rec) else "") for j, h in enumerate(hdr)}
            want[(path, i, tuple(sorted(fields.items())))] += 1
    assert rows_of_spark(exports.csv_dir_scan_job(spark, sf01)) == want


def test_tag_source(spark, sf01, parsed):
    want = Counter()
    for path, recs in parsed.items():
        stem = re.sub(r"\.[^.]*$", "", path.rsplit("/", 1)[-1])
        for i in range(1, len(recs)):
            want[(path, i, stem)] += 1
    assert rows_of_spark(exports.tag_source_job(spark, sf01)) == want


def test_header_variants(spark, sf01, parsed):
    variants = Counter(tuple(recs[0]) for recs in parsed.values())
    want = Counter()
    for h, n in variants.items():
        other = any(set(o) == set(h) and o != h for o in variants)
        want[(h, n, other)] += 1
    assert rows_of_spark(exports.header_variants_job(spark, sf01)) == want


def test_combine_audit_totals_agree(spark, sf01, parsed):
    got = exports.combine_audit_job(spark, sf01).collect()
    assert len(got) == len(parsed)
    for r in got:
        recs = parsed[f"{r.folder}/{r.file_name}"]
        assert r.rows == len(recs) - 1
        assert r.total_in == r.total_out
        folder_files = [p for p in parsed if p.rsplit("/", 1)[0] == r.folder]
        assert r.files == len(folder_files)
        names = {h for p in folder_files for h in parsed[p][0]} | {NB}
        assert r.n_columns == len(names)


def test_infer_types(spark, sf01, parsed):
    values = {}
    for path, recs in parsed.items():
        hdr = recs[0]
        stem = re.sub(r"\.[^.]*$", "", path.rsplit("/", 1)[-1])
        values.setdefault(NB, [])
        for h in hdr:
            values.setdefault(h, [])
        for rec in recs[1:]:
            for j, h in enumerate(hdr):
                if h != NB and j < len(rec) and rec[j] != "":
                    values[h].append(rec[j])
            values[NB].append(stem)
    want = Counter()
    for col, vals in values.items():
        if all(re.fullmatch(r"-?(0|[1-9][0-9]*)", v) for v in vals):
            t = "long"
        elif all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) for v in vals):
            t = "double"
        else:
            t = "string"
        want[(col, t, len(vals))] += 1
    assert rows_of_spark(exports.infer_types_job(spark, sf01)) == want


def test_union_by_name_aligns_and_keeps_duplicates(spark):
    from dealtrail.operators.sets import union_by_name

    a = spark.createDataFrame([("1", "x")], "a string, b string")
    b = spark.createDataFrame([("y", "1"), ("y", "1")], "b string, a string")
    c = spark.createDataFrame([("z",)], "c string")
    got = Counter(tuple(r) for r in union_by_name([a, b, c]).select("a", "b", "c").collect())
    assert got == Counter([("1", "x", None), ("1", "y", None), ("1", "y", None), (None, None, "z")])


def test_typed_combined_follows_inferred_types(spark, sf01):
    types = {r.column_name: r.inferred_type for r in exports.infer_types_job(spark, sf01).collect()}
    from dealtrail.sources.tables import read_table

    typed = exports.typed_combined(read_table(spark, sf01, "export_files")).limit(200).collect()
    assert typed
    for r in typed:
        for name, kind in (("longs", "long"), ("doubles", "double"), ("strings", "string")):
            assert all(types[k] == kind for k in (r[name] or {}))


def test_cross_neighborhood_duplicates(spark, sf01, parsed):
    keys = ["כתובת", "תאריך עסקה", "מחיר", "גוש/חלקה/תת-חלקה"]
    tags, counts = {}, Counter()
    for path, recs in parsed.items():
        stem = re.sub(r"\.[^.]*$", "", path.rsplit("/", 1)[-1])
        hdr = recs[0]
        for rec in recs[1:]:
            row = {h: (rec[j] if j < len(rec) else "") for j, h in enumerate(hdr)}
            k = tuple(row.get(h) for h in keys)
            tags.setdefault(k, set()).add(stem)
            counts[k] += 1
    want = Counter((*k, len(t), counts[k]) for k, t in tags.items() if len(t) >= 2)
    assert rows_of_spark(exports.cross_neighborhood_duplicates_job(spark, sf01)) == want
