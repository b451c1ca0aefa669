"""Fill-in-the-middle texts against a plain version of the same rules, and back to the original."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from dealtrail.llm.fill_middle import fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    n = len(units)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    return doc_id, n, form, len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"


def test_equals_plain_version_and_is_reversible(spark, docs, no_docs, texts):
    odd = [(1000 + k, t) for k, t in enumerate(["a <P> b", "  x y\x1f \v\f z  ", "é 日本 \n", "\n", "x", " x"] * 20)]
    table = docs.select("doc_id", "text", "source").unionByName(spark.createDataFrame(odd, "doc_id bigint, text string"), allowMissingColumns=True)
    rows = [x[:2] for x in texts] + odd
    made = fill_in_middle(table)
    assert sorted(map(tuple, made.collect()), key=str) == sorted((plain_version(*x) for x in rows), key=str)
    back = made.select("doc_id", restored("output", "form").alias("text")).collect()
    assert sorted(map(tuple, back)) == sorted((k, t or "") for k, t in rows)
    assert {r.form for r in made.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    assert fill_in_middle(no_docs).count() == 0
    assert fill_in_middle(table.withColumn("doc_id", F.lit(None).cast("bigint"))).count() == len(rows)
