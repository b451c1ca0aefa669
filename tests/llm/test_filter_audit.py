"""The filter audit against a plain walk of every document through every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from dealtrail.llm.filter_audit import filter_audit, quality_filters


def fails(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    bad = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search("[#$%&*|]", text),
        "E": any(t == text and k < doc_id for k, t, _ in rows)}
    return {k for k, v in bad.items() if v}


def walk(rows, labels):
    out, shapley = Counter(), Counter()
    for doc_id, text, part in rows:
        failed, (good, toxic) = fails(doc_id, text, rows), labels.get(doc_id, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            gone = next((k for k, f in enumerate(order, 1) if f in failed), 6)
            for k, f in enumerate(order, 1):
                at = (part, order, k)
                out[*at, "kept"] += gone > k
                out[*at, "removed"] += gone == k
                out[*at, "redundant"] += f in failed and gone < k
                out[*at, "unique_fails"] += failed == {f}
                out[*at, "good_lost"] += gone == k and good == 1
                out[*at, "toxic_lost"] += gone == k and toxic == 1
                shapley[part, f] += gone == k
    return out, shapley


def test_equals_a_walk_of_every_document(spark, docs, no_docs, texts):
    marked = [(600 + k, t, f"s{k % 2}") for k, t in enumerate(["One & two", "SHOUTING text", "a b c " * 90, "One & two", "x" * 5, "a b c " * 90])]
    rows = [(k, t or "", s or "") for k, t, _, s, *_ in texts if k != 404] + marked
    table = spark.createDataFrame([(*x, 1) for x in rows], "doc_id bigint, text string, source string, part int")
    labels = {k: (k % 2, int(k % 5 == 0)) for k, *_ in rows if k % 3}
    known = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(7, None, None), (-1, 1, 1)], "doc_id bigint, quality int, toxic int")
    want, shapley = walk(rows, labels)
    got = filter_audit(table, known, quality_filters()).collect()
    assert len(got) == 600 * len({s for *_, s in rows})
    for r in got:
        for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[c] == want[r.part, r.filter_order, r.step, c], (r, c)
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]
    assert filter_audit(no_docs, known, quality_filters()).count() == 0
