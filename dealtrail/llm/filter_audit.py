"""How a chain of document filters interacts: what each removes, in every order.

Every document has a mask of the filters that it fails. Few masks exist, so documents are counted by
mask first. In an order, a document goes at the step of the first filter that it fails: the minimum
over filters of a cost (0 where it fails, endless elsewhere) plus the filter's position. Taken for all
masks and orders at once, this is a min-plus product of two small matrices, and its result says to
which step each count belongs.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealtrail.llm.mixing import WORD

AUDIT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
         "good_lost bigint, toxic_lost bigint, shapley bigint")


def quality_filters(text: Column | str = "text") -> dict[str, Column]:
    """Failure conditions on a text: A few words, B repeated words, C capitals, D markup characters."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def removal_steps(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For ``n`` filters: which of them each mask fails (masks x n), each one's step in every order
    (n x orders) and the step at which each mask goes (masks x orders; n + 1: it stays)."""
    fails = (np.arange(2**n)[:, None] >> np.arange(n) & 1).astype(bool)
    position = np.argsort(np.array([*permutations(range(n))]), axis=1).T + 1
    cost = np.where(fails, 0, n + 1)
    return fails, position, np.minimum((cost[:, :, None] + position).min(axis=1), n + 1)


def _audit_part(part: str, names: str, masks: np.ndarray, counts: np.ndarray) -> pa.Table:
    """The rows of one part from its masks and their counts (masks x documents, good ones, toxic ones)."""
    n = len(names)
    fails, position, gone = removal_steps(n)
    orders = position.shape[1]
    removed = np.zeros((orders, n + 1, 3), np.int64)
    np.add.at(removed, (np.arange(orders), gone[masks] - 1), counts[:, None])
    kept = counts[:, 0].sum() - np.cumsum(removed[:, :n, 0], axis=1)
    order = np.argsort(position, axis=0).T
    late = fails[masks][:, :, None] & (gone[masks][:, None] < position)
    redundant = np.einsum("m,mfo->of", counts[:, 0], late)
    only = np.bincount(masks, counts[:, 0], 2**n).astype(np.int64)[1 << np.arange(n)]
    shares = np.zeros(n, np.int64)
    np.add.at(shares, order, removed[:, :n, 0])
    flat = lambda x: pa.array(x.ravel(), pa.int64())
    return pa.table({
        "part": pa.array([part] * orders * n), "filter_order": pa.array(np.repeat(["".join(names[f] for f in o) for o in order], n)),
        "step": pa.array(np.tile(np.arange(1, n + 1), orders), pa.int32()), "kept": flat(kept), "removed": flat(removed[:, :n, 0]),
        "redundant": flat(np.take_along_axis(redundant, order, axis=1)), "unique_fails": flat(only[order]),
        "good_lost": flat(removed[:, :n, 1]), "toxic_lost": flat(removed[:, :n, 2]), "shapley": flat(shares[order]),
    })


def filter_audit(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], repeats: str = "E") -> DataFrame:
    """Audit ``filters`` (one-letter name to failure condition on ``docs``), and one more named ``repeats``
    that fails documents whose text a smaller doc_id has too, in every order and per source.

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic (0 or 1; documents may lack
    them). Returns for each part (source), filter_order and step: documents kept after the step, removed
    in it, redundant (failing its filter, but removed before), unique_fails (failing only its filter),
    good_lost and toxic_lost (removed in it with quality or toxic 1) and shapley (removed by its filter in
    all orders together).

    Null texts and sources are empty ones. Of repeated labels of a document the largest count. Rows that
    repeat an id count each, and do not repeat one another's text. An empty table gives no rows.

    Texts stay where they are read. Documents are counted before they are moved, so neither a large
    source nor a text that many documents share gathers in one task.
    """
    names = "".join(filters) + repeats
    mask = sum((F.coalesce(c, F.lit(False)).cast("int") * (1 << k) for k, c in enumerate(filters.values())), F.lit(0))
    read = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"), mask.alias("mask"))
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        *[F.coalesce(F.max(c) == 1, F.lit(False)).cast("int").alias(c) for c in ("quality", "toxic")])
    known = read.join(marks, read["doc_id"] == marks["_id"], "left").fillna(0, ["quality", "toxic"])
    same = ["digest", "mask", "part", "quality", "toxic"]
    # Of the documents with one text, those with the smallest id are first; the others repeat it.
    texts = known.groupBy(*same, "doc_id").agg(F.count(F.lit(1)).alias("n")).groupBy(*same).agg(
        F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    firsts = F.when(F.col("first.doc_id").eqNullSafe(least), F.col("first.n")).otherwise(0)
    again = 1 << len(filters)
    cells = texts.withColumn("firsts", firsts).select("part", "quality", "toxic", F.explode(F.array(
        F.struct("mask", F.col("firsts").alias("n")), F.struct((F.col("mask") + again).alias("mask"), (F.col("n") - F.col("firsts")).alias("n")))).alias("c"))
    counts = cells.groupBy("part", "c.mask").agg(*[F.sum(w * F.col("c.n")).alias(x) for x, w in (("n", F.lit(1)), ("good", F.col("quality")), ("bad", F.col("toxic")))])

    def steps(key: tuple, table: pa.Table) -> pa.Table:
        return _audit_part(key[0].as_py(), names, table["mask"].to_numpy(), np.stack([table[c].to_numpy() for c in ("n", "good", "bad")], axis=1))

    return counts.groupBy("part").applyInArrow(steps, AUDIT)
