"""Small rows for the text operators, with nulls, empty and repeated rows and a very long text."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, copies int"


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """(doc_id, text, lang, source, ...) made up for the tests; the last column's name clashes."""
    r = random.Random(5)
    syllables = {"en": ["the", "ing", "er", "on", "wh", "at"], "de": ["sch", "ung", "ein", "ü", "pf", "ch"]}
    make = lambda lang, n: " ".join("".join(r.choices(syllables[lang], k=r.randint(1, 3))) for _ in range(n))
    rows = [(i, make(lang := ("en", "de")[i % 2], r.randint(5, 300)), lang, f"s{i % 3}") for i in range(120)]
    rows += [(200 + i, f" {rows[i][1]}\n\t", rows[i][2], "s0") for i in range(10)]  # copies but for white space
    edited = [rows[i][1].split() for i in range(20, 30)]
    rows += [(300 + i, " ".join([*w[:-1], "changed"]), "en", None) for i, w in enumerate(edited)]
    rows += [(400, None, None, None), (401, "", None, "s1"), (402, " \n", None, "s1"), (403, "!!! 123", None, "s1"),
             (404, make("en", 30_000), "en", "s2"), (405, "One", "en", "s2"), rows[0], rows[0]]
    return [(*x, None, 7) for x in rows]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
