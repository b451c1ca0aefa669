"""Scoring texts by context-tree weighting over bytes.

A text is its lower-cased words, a space between them and a line feed at the end. Every byte is
eight binary decisions. For each context of up to five earlier bytes, a Krichevsky-Trofimov
estimator predicts the decision, and the weighting mixes the estimates of all depths by how well
each would have coded the training texts. A unigram word model is scored beside it.

Counts come from all training texts and are weighted where Spark has gathered them. Each distinct
gram (a byte and its context) is scored there too, beside all nodes of its part of the tree. Only what is looked up for nearly every byte or word is broadcast: the most
frequent grams and words, at most a fixed number of each. Rarer ones are looked up by a join, so
both models are exact however much text they learn from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.llm.common import encoded, per_batch
from dealtrail.llm.shingles import WordHashes
from dealtrail.session import stored

DEPTH = 5
_BYTE = np.uint64(8)
_END = b"\n"


def grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts (lists of words) with the ``DEPTH`` bytes before it, as one integer,
    and where each text starts. Zero bytes stand before a text."""
    parts = [bytes(DEPTH) + b" ".join(x).replace(b"\0", b"\1") + _END for x in texts]
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
    g = np.zeros(len(data) - DEPTH, np.uint64)
    for i in range(DEPTH + 1):
        g = g << _BYTE | data[i : len(data) - DEPTH + i]
    sizes = np.array([len(x) - DEPTH for x in parts])
    return g[g & np.uint64(255) != 0], np.cumsum(sizes) - sizes


def decisions(byte: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of a byte's eight bits: the bits before it (behind a leading one) and the bit."""
    full = byte | np.uint64(256)
    for k in range(7, -1, -1):
        yield full >> np.uint64(k + 1), (full >> np.uint64(k)) & np.uint64(1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.zeros_like(x)
    for _ in range(7):  # Stirling's series is exact enough from 7 on
        low = x < 7
        shift -= np.where(low, np.log(x), 0)
        x = np.where(low, x + 1, x)
    return shift + (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3)


def _summed(key: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    key, at = np.unique(key, return_inverse=True)
    return [key, *(np.bincount(at, v, len(key)) for v in values)]


def weigh(key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None, depth: int, top: int) -> tuple[list[tuple], tuple]:
    """Nodes from ``depth`` up to ``top``: (depth, key, count, chance of a one, weight of stopping).

    A key is a context of ``depth`` bytes and the bits before the decision; ``below`` is the log
    probability that the nodes one byte deeper give to the training bits. Also returns the next
    level's input."""
    out = []
    for d in range(depth, top - 1, -1):
        own = _log_gamma(ones + 0.5) + _log_gamma(zeros + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
        if below is None:
            stop, log_p = np.ones(len(key)), own
        else:
            stop, log_p = 1 / (1 + np.exp(np.clip(below - own, -50, 50))), np.logaddexp(own, below) - np.log(2)
        out.append((d, key, zeros + ones, (ones + 0.5) / (zeros + ones + 1), stop))
        if d:
            key, zeros, ones, below = _summed(key & np.uint64((1 << 8 * d) - 1), zeros, ones, log_p)
    return out, (key, zeros, ones, below)


Nodes = dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by depth: sorted keys, chance of a one, weight of stopping


def walk(nodes: Nodes, g: np.ndarray, before: np.ndarray, depths: range) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Follow the contexts of grams ``g`` through ``depths``, for the decision after the bits ``before``.

    Returns the chance of a one from the nodes passed, the weight left for deeper ones, and the
    chance at the last node found (not a number if there is none)."""
    left, chance, last, live = np.ones(len(g)), np.zeros(len(g)), np.full(len(g), np.nan), np.arange(len(g))
    for d in depths:
        keys, p, stop = nodes.get(d, (np.zeros(0, np.uint64),) * 3)
        want = ((g[live] >> _BYTE) & np.uint64((1 << 8 * d) - 1)) << _BYTE | before[live]
        at = np.searchsorted(keys, want)
        found = np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == want) if len(keys) else np.zeros(0, int)
        live, at = live[found], at[found]
        last[live] = p[at]
        chance[live] += left[live] * stop[at] * p[at]
        left[live] *= 1 - stop[at]
    return chance, left, last


class Places:
    """Where values stand in an array of distinct 64-bit keys, by hash tables without chains: keys
    whose slot is taken go to the next table. The last keys of the array are found fastest."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.tables, rest = keys, [], np.arange(len(keys), dtype=np.int32)
        while len(rest):
            self.tables.append(np.zeros(2 << len(rest).bit_length(), np.int32))
            slot = self._slot(keys[rest], len(self.tables) - 1)
            self.tables[-1][slot] = rest
            rest = rest[self.tables[-1][slot] != rest]

    def _slot(self, keys: np.ndarray, k: int) -> np.ndarray:
        factor = np.uint64(0x9E3779B97F4A7C15 * (2 * k + 1) % 2**64)
        return keys.view(np.uint64) * factor >> np.uint64(65 - len(self.tables[k]).bit_length())

    def __call__(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each value, and which values are not among the keys."""
        at, missing = np.zeros(len(values), np.int32), np.arange(len(values))
        for k, table in enumerate(self.tables):
            wanted = values[missing] if k else values
            found = table[self._slot(wanted, k)]
            at[missing] = found
            missing = missing[self.keys[found] != wanted]
        return at, missing


def _most_frequent(table: DataFrame, column: str, most: int) -> int:
    """The smallest power of two so that at most ``most`` rows have at least that count."""
    sizes = {int(r[0]): r[1] for r in table.groupBy(F.floor(F.log2(column)).alias("k")).count().collect()}
    left, k = most, max(sizes, default=0)
    while k >= 0 and (left := left - sizes.get(k, 0)) >= 0:
        k -= 1
    return 1 << (k + 1)


def count_training(docs: DataFrame) -> DataFrame:
    """How often each gram and word hash occurs in ``docs``: word (boolean), key, n; stored."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            texts = encoded(batch)
            for k in range(0, len(texts), 1000):
                part = [x.lower().split() for x in texts[k : k + 1000]]  # words take several times the memory of a text
                for word, keys in ((False, grams(part)[0]), (True, hashes([w for x in part for w in [*x, _END]]))):
                    key, n = np.unique(keys, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), word)), pa.array(key.view(np.int64)), pa.array(n)], names=["word", "key", "n"])

    return stored(docs.select("text").mapInArrow(count, "word boolean, key bigint, n bigint").groupBy("word", "key").agg(F.sum("n").alias("n")), "counts")


def score_grams(counts: DataFrame) -> DataFrame:
    """key, uses, score: the log10 probability of every gram with ``uses`` > 0, by the context tree
    of all grams with ``n`` > 0 in ``counts`` (key, n, uses).

    Contexts that end in the same two bytes are a subtree, weighted and looked up together; the
    levels above have at most 65,536 contexts and are finished on the driver.
    """
    def subtree(table: pa.Table) -> pa.Table:
        g, n, uses = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy(), table["uses"].to_numpy()
        seen, nodes, upper = n > 0, {}, (np.zeros(0, np.uint64), *[np.zeros(0)] * 3)
        if seen.any():
            known, n = g[seen], n[seen]
            levels = [_summed((known >> _BYTE) << _BYTE | before, n * (bit == 0), n * (bit == 1)) for before, bit in decisions(known & np.uint64(255))]
            key, zeros, ones = (np.concatenate(x) for x in zip(*levels, strict=True))
            order = np.argsort(key)
            found, upper = weigh(key[order], zeros[order], ones[order], None, DEPTH, 3)
            nodes = {d: (k, p, stop) for d, k, _, p, stop in found}
        used = np.flatnonzero(uses)
        g, deep = g[used], np.zeros((len(used), 8))
        for k, (before, _) in enumerate(decisions(g & np.uint64(255))):
            chance, left, last = walk(nodes, g, before, range(3, DEPTH + 1))
            deep[:, k] = chance + left * last
        key, zeros, ones, below = upper
        deep = pa.ListArray.from_arrays(np.arange(0, 8 * len(g) + 1, 8, dtype=np.int32), deep.ravel())
        pad = np.zeros(len(g))
        return pa.concat_tables([
            pa.table({"key": g.view(np.int64), "uses": uses[used], "zeros": pad, "ones": pad, "below": pad, "deep": deep}),
            pa.table({"key": key.view(np.int64), "uses": np.zeros(len(key), np.int64), "zeros": zeros, "ones": ones, "below": below, "deep": pa.nulls(len(key), deep.type)})])

    ends = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    parts = stored(counts.groupBy(ends.alias("ends")).applyInArrow(
        subtree, "key bigint, uses bigint, zeros double, ones double, below double, deep array<double>"), "subtrees")
    upper = parts.filter("deep is null").select("key", "zeros", "ones", "below").toArrow().sort_by("key")
    top: Nodes = {}
    if upper.num_rows:
        key, *values = (c.to_numpy() for c in upper.columns)
        top = {d: (k, p, stop) for d, k, _, p, stop in weigh(key.view(np.uint64), *values, 2, 0)[0]}
    shared = counts.sparkSession.sparkContext.broadcast(top)

    def finish(batch: pa.RecordBatch) -> dict:
        g = batch.column(0).to_numpy().view(np.uint64)
        deep, total = batch.column(2).flatten().to_numpy().reshape(-1, 8), np.zeros(len(g))
        for k, (before, bit) in enumerate(decisions(g & np.uint64(255))):
            chance, left, last = walk(shared.value, g, before, range(3))
            # Without a deeper node the last one found counts for the rest, without any an even chance.
            chance += left * np.where(np.isnan(deep[:, k]), np.where(np.isnan(last), 0.5, last), deep[:, k])
            total += np.log10(np.where(bit == 1, chance, 1 - chance))
        return {"key": batch.column(0), "uses": batch.column(1), "score": total}

    return stored(per_batch(parts.filter("deep is not null").select("key", "uses", "deep"), finish, "key bigint, uses bigint, score double"), "grams")


def score_documents(docs: DataFrame, training: DataFrame, most_grams: int = 1 << 21, most_words: int = 1 << 20) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by models learned from ``training`` (text).

    Columns: doc_id, n_tokens (words and one end), n_known (those that occur in training),
    train_tokens, base_score (unigram words, add-one smoothing with one unknown word) and score, both
    log10 probabilities of the text. Null texts count as empty and have one token. Without training
    texts every bit has an even chance. Repeated rows are scored each; other columns are ignored.
    ``most_grams`` and ``most_words`` bound what is broadcast; the result does not depend on them.
    """
    spark = docs.sparkSession
    counts = count_training(training)
    known = counts.filter("not word").select("key", "n", F.col("n").alias("uses"))
    scores = score_grams(known)
    words = counts.filter("word").select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least = _most_frequent(words, "n", most_words)
    frequent = words.filter(F.col("n") >= least).toArrow().sort_by("key")
    common = scores.filter(F.col("uses") >= _most_frequent(scores, "uses", most_grams)).toArrow().sort_by("uses")
    shared = spark.sparkContext.broadcast((
        common["key"].to_numpy(), common["score"].to_numpy(), frequent["key"].to_numpy(), np.log10(frequent["n"].to_numpy() + 1.0)))
    columns = ["row", "doc_id", "n_tokens", "n_known", "known", "score", "rare", "rare_grams"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_keys, gram_scores, keys, logs = shared.value
        places, hashes, row = Places(gram_keys), WordHashes(), TaskContext.get().partitionId() << 40
        for batch in batches:
            texts, ids = encoded(batch), batch.column(0).to_pylist()
            for k in range(0, len(texts), 500):
                part, out = [x.lower().split() for x in texts[k : k + 500]], []
                g, starts = grams(part)
                g = g.view(np.int64)
                at, missing = places(g)
                values = gram_scores[at] if len(gram_scores) else np.zeros(len(g))
                values[missing] = 0
                rare = np.split(g[missing], np.searchsorted(missing, starts[1:]))
                for doc_id, tokens, value, others in zip(ids[k : k + 500], part, np.add.reduceat(values, starts).tolist(), rare, strict=True):
                    h = hashes([*tokens, _END]).view(np.int64)
                    at = np.minimum(np.searchsorted(keys, h), max(0, len(keys) - 1))
                    found = keys[at] == h if len(keys) else np.zeros(len(h), bool)
                    out.append((row, doc_id, len(h), int(found.sum()), float(logs[at[found]].sum()), value, h[~found], others))
                    row += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names=columns)

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    scored = stored(docs.select("doc_id", "text").mapInArrow(
        score, "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, known double, score double, rare array<bigint>, rare_grams array<bigint>"), "scored")
    rare = scored.select("row", F.explode("rare").alias("key")).join(words.filter(F.col("n") < least), "key")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    # Grams that are rare in training, or not in it, are scored beside the whole tree as well.
    rare_grams = scored.select("row", F.explode("rare_grams").alias("key"))
    asked = rare_grams.groupBy("key").agg(F.lit(0).cast("bigint").alias("n"), F.count(F.lit(1)).alias("uses"))
    asked = known.withColumn("uses", F.lit(0).cast("bigint")).unionByName(asked).groupBy("key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
    rare_grams = rare_grams.join(score_grams(asked), "key").groupBy("row").agg(F.sum("score").alias("others"))
    number = lambda name: F.coalesce(F.col(name), F.lit(0))
    return scored.join(rare, "row", "left").join(rare_grams, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + number("more")).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("known") + number("logs") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"), (F.col("score") + number("others")).alias("score"))
