"""The similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from dealtrail.llm import jaccard_join, shingles


def components(rows, words, percent):
    """(doc_id, shingles, smallest id reachable) of every row, by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    top = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and top[i] != top[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                top = [top[j] if t == top[i] else t for t in top]
    least = {t: min(rows[i][0] for i in range(len(rows)) if top[i] == t) for t in set(top)}
    return sorted((rows[i][0], len(sets[i]), least[t]) for i, t in enumerate(top))


def found(table, words, percent, **options):
    return sorted(tuple(r) for r in jaccard_join.similar_documents(table, words, percent, **options).collect())


def test_equals_brute_force(docs, no_docs, texts):
    rows = [x[:2] for x in texts]
    for words, percent in ((3, 90), (5, 80)):
        assert found(docs, words, percent) == components(rows, words, percent)
    assert found(no_docs, 3, 90) == []


def edited(r, words, n):
    """A copy with ``n`` of its words replaced, none of them close together."""
    at = set(r.sample(range(4, len(words) - 4, 4), n))
    return [f"x{r.random()}" if i in at else w for i, w in enumerate(words)]


@pytest.mark.parametrize("percent", [80, 90])
def test_copies_of_copies_and_texts_near_the_limit(spark, percent):
    # Made-up texts: copies of one text with more and more edits, copies of these, and a passage that
    # all texts share.
    r = random.Random(percent)
    first = [f"w{i}" for i in range(300)]
    passage = [f"p{i}" for i in range(60)]
    near = [edited(r, first, n) for n in (*range(1, 16), 2, 3, 4, 5, 9)]
    far = [edited(r, near[k % 20], n) for k in range(60) for n in (1 + k % 9,)]
    short = [[f"s{i}" for i in range(k, k + n)] for k in range(3) for n in (1, 2, 3, 5, 12, 13, 14, 21, 22)]
    other = [[f"o{k}-{i}" for i in range(20 * k)] + passage for k in range(1, 30)]
    rows = [(k, " ".join(w)) for k, w in enumerate([*near, *far, *short, *other])]
    r.shuffle(rows)
    rows += [(3, rows[70][1]), (3, None), (900, rows[5][1]), rows[0]]  # repeated ids and rows
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    want = components(rows, 3, percent)
    for part in (1000, 7):
        assert found(table, 3, percent, part=part) == want


@pytest.mark.parametrize("percent", [75, 80, 90, 95])
def test_linked_sets_always_meet_in_a_list(percent):
    r = np.random.default_rng(percent)
    for size in [*range(1, 60), 200, 1000, 5000]:
        a = np.unique(r.integers(0, 2**64, size, np.uint64))
        larger = np.unique(np.concatenate([a, r.integers(0, 2**64, (100 - percent) * size // percent, np.uint64)]))
        swapped = (100 - percent) * 2 * size // (100 + percent) // 2
        other = np.unique(np.concatenate([a[swapped:], r.integers(0, 2**64, swapped, np.uint64)]))
        for b in (larger, other):
            if len(np.setxor1d(a, b)):
                assert np.intersect1d(jaccard_join.block_keys(a, percent), jaccard_join.block_keys(b, percent)).size


@pytest.mark.parametrize("piece", [shingles._PIECE, 64, 16])
def test_equal_words_have_equal_hashes(monkeypatch, piece):
    monkeypatch.setattr(shingles, "_PIECE", piece)
    r = random.Random(piece)
    parts = [b" ", b"\n", b"a", b"B", b"b", b"ab", "é日".encode(), *(b"x" * n for n in (1, 5, 15, 16, 17, 64, 65, 200))]
    seen = {}
    for _ in range(300):
        text = b"".join(r.choices(parts, k=r.randint(0, 60)))
        words, hashes = text.lower().split(), shingles.word_hashes(text).tolist()
        assert len(words) == len(hashes)
        assert all(seen.setdefault(w, h) == h for w, h in zip(words, hashes, strict=True))
    assert len(set(seen.values())) == len(seen)
