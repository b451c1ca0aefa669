"""Languages of texts as mixtures: expectation-maximisation over n-gram likelihoods.

Each language has a distribution over hashed character trigrams. A document is explained as a
mixture of languages: starting from the best single one, a language joins the set only if it raises
the fitted log-likelihood by more than a penalty that grows with the document's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

BUCKETS = 1 << 16
# ASCII characters that are not letters all count as a space.
_LETTER = np.array([chr(c).isalpha() for c in range(128)])


def trigrams(text: str) -> np.ndarray:
    """Buckets of the character trigrams that hold at least two letters, without regard to case."""
    c = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    c = np.where(c < 128, np.where(_LETTER[np.minimum(c, 127)], c, 32), c)
    a, b, d = c[:-2], c[1:-1], c[2:]
    h = (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77) ^ d * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F) >> np.uint32(16)
    return h[(a == 32).astype(np.int8) + (b == 32) + (d == 32) < 2]


@dataclass
class Languages:
    """Names of the known languages and each one's trigram probabilities (buckets x languages)."""

    names: list[str]
    likelihood: np.ndarray
    penalty: float = 3.0

    def mixture(self, text: str) -> dict[str, float]:
        """Shares of the languages found in ``text``; none for a text without letters."""
        if not self.names or not any(map(str.isalpha, text)):
            return {}
        grams, counts = np.unique(trigrams(text), return_counts=True)
        p = self.likelihood[grams]
        total = counts.sum()
        chosen = [int((counts @ np.log(p)).argmax())]
        share, mix = np.ones(1), p[:, chosen[0]]
        while total and len(chosen) < len(self.names):
            # At the best fit no language outside the set has a mean likelihood ratio above one.
            gain = (counts / mix) @ p / total
            gain[chosen] = 0
            if gain.max() <= 1:
                break
            tried = [*chosen, int(gain.argmax())]
            fitted, new = self._fit(p[:, tried], counts / total)
            if counts @ np.log(new / mix) <= self.penalty * np.log(total + 1):
                break
            chosen, share, mix = tried, fitted, new
        return {self.names[k]: float(s) for k, s in zip(chosen, share, strict=True)}

    @staticmethod
    def _fit(p: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = np.full(p.shape[1], 1 / p.shape[1])
        for _ in range(50):
            new = (weight / (p @ share)) @ p * share
            if np.abs(new - share).max() < 1e-4:
                break
            share = new
        return share, p @ share


def learn_languages(labelled: DataFrame, per_language: int = 5000) -> Languages:
    """Learn from ``labelled`` (doc_id, text, lang): about ``per_language`` documents of each
    language, chosen by a hash of their id; rows without text or language teach nothing."""
    known = labelled.filter("lang is not null and text is not null")
    rate = {r[0]: min(1.0, per_language / r[1]) for r in known.groupBy("lang").count().collect()}
    names = sorted(rate)
    if not names:
        return Languages([], np.zeros((BUCKETS, 0)))
    share = F.element_at(F.create_map(*[F.lit(x) for kv in rate.items() for x in kv]), F.col("lang"))
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(names), BUCKETS), np.int64)
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[names.index(lang)] += np.bincount(trigrams(text), minlength=BUCKETS)
        lang, gram = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(lang.astype(np.int32)), pa.array(gram.astype(np.int32)), pa.array(seen[lang, gram])], names=["lang", "gram", "n"])

    counts = np.full((BUCKETS, len(names)), 0.1)
    for lang, gram, n in sample.mapInArrow(count, "lang int, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n")).toPandas().itertuples(index=False):
        counts[gram, lang] += n
    return Languages(names, counts / counts.sum(axis=0))


def identify(docs: DataFrame, languages: Languages, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with lang_pred (the language with the largest share) and score (that share).

    A text that is null or has no letter gets ``und`` and score 0. ``keep`` names the columns of
    ``docs`` to return, all by default; columns named like the new ones are replaced.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    schema = StructType([*docs.select(names).schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    target = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [max(m.items(), key=lambda x: (x[1], x[0])) if (m := shared.value.mixture(x or "")) else ("und", 0.0) for x in batch.column(0).to_pylist()]
            columns = [*batch.columns[1:], pa.array([x[0] for x in best], pa.string()), pa.array([min(1.0, x[1]) for x in best], pa.float64())]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, target, strict=True)], schema=target)

    return docs.select(F.col("text").alias("_text"), *names).mapInArrow(predict, schema)
