"""Mixing sources to target weights by hash thresholds.

Every document has a fixed pseudo-random position, a hash of its id. A source's budget is met by
taking all its documents as often as they fit whole, and once more those whose position lies under
a threshold. The threshold comes from histograms of words by source and hash bucket: only the
bucket in which the budget runs out is split further, so nothing is sorted. Thresholds of smaller
budgets lie below those of larger ones, so a smaller mix is part of every larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealtrail.session import stored

WORD = r"[^\x20\x09-\x0D]+"
# A position has 63 bits, looked at nine bits at a time.
_STEP, _BITS = 9, 63
_PLAN = "source string, source_size bigint, target double, whole int, below bigint"


def position():
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 1)


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (number of words; a null text has none) of each row."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))


def targets(sizes: dict[str | None, int], weights: Sequence[float] = (1, 2, 3), most: int = 3) -> dict[str | None, float]:
    """Words to take from each source: the total, shared by weight, at most ``most`` times its size.

    Sources get the weights in turn, by code point order with null last. What a source can't take
    is shared again among the others until none is above its limit.
    """
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {x: weights[k % len(weights)] for k, x in enumerate(names)}
    rest, open_, out = float(sum(sizes.values())), list(names), {}
    while open_:
        share = rest / sum(weight[x] for x in open_)
        full = [x for x in open_ if weight[x] * share > most * sizes[x]]
        if not full:
            return out | {x: weight[x] * share for x in open_}
        for x in full:
            out[x] = float(most * sizes[x])
            rest -= out[x]
        open_ = [x for x in open_ if x not in out]
    return out


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3) -> DataFrame:
    """One row per source: its size, target, how often all its documents are taken (``whole``) and
    the position below which they are taken once more (``below``).

    ``sizes`` has doc_id, source and size, and is read a few times, so it should be stored. The
    driver holds one row per source.
    """
    spark = sizes.sparkSession
    total = {r[0]: r[1] for r in sizes.groupBy("source").agg(F.sum("size")).collect()}
    target = targets(total, weights, most)
    whole = {x: min(most, int(target[x] // n)) if (n := total[x]) else 0 for x in total}
    below = dict.fromkeys(total, 0)
    budget = {x: max(0.0, target[x] - whole[x] * total[x]) for x in total if whole[x] < most and total[x]}
    for shift in range(_BITS - _STEP, -1, -_STEP):
        if not budget:
            break
        # Documents in the bucket where each source's budget runs out; at first, all documents.
        at = spark.createDataFrame([(x, below[x] >> (shift + _STEP), left) for x, left in budget.items()], "s string, prefix bigint, budget double")
        rows = sizes.withColumn("_at", position())
        inside = rows.join(at if len(budget) > 10_000 else F.broadcast(at), rows["source"].eqNullSafe(at["s"]) & (F.shiftrightunsigned("_at", shift + _STEP) == at["prefix"]))
        counts = inside.groupBy("s", "budget", F.shiftrightunsigned("_at", shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.count_if(F.col("size") > 0).alias("n"))
        upto = F.sum("words").over(Window.partitionBy("s").orderBy("bucket"))
        edge = counts.withColumn("upto", upto).filter("upto > budget and upto - words <= budget")
        found = {r["s"]: r for r in edge.collect()}
        for x in list(budget):
            if x not in found:  # rounding left a budget that all its documents just meet
                below[x] = ((below[x] >> (shift + _STEP)) + 1) << (shift + _STEP)
                del budget[x]
                continue
            r = found[x]
            below[x] = r["bucket"] << shift
            budget[x] -= r["upto"] - r["words"]
            if r["n"] == 1 or not shift:  # one document left: taken if that comes nearer to the target
                if budget[x] > r["words"] / 2:
                    below[x] += 1 << shift
                del budget[x]
    for x in total:
        if below[x] == 1 << _BITS:  # the budget takes every document once more
            whole[x], below[x] = whole[x] + 1, 0
    return spark.createDataFrame([(x, total[x], target[x], whole[x], below[x]) for x in total], _PLAN)


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` (doc_id, source and any others) with source_size, target and ``copies``: how often
    the mix takes the document. The plan's small table is broadcast; documents are not moved."""
    p = plan.withColumnRenamed("source", "_source")
    p = F.broadcast(p) if p.count() <= 100_000 else p
    copies = F.col("whole") + (position() < F.col("below")).cast("int")
    columns = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    return docs.select(columns).join(p, docs["source"].eqNullSafe(p["_source"])).select(*columns, "source_size", "target", copies.alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Size, source size, target and taken words of every document under the mix.

    Null sources form one source and null texts have size 0; an empty table gives no rows; rows that
    repeat an id are taken alike; other columns are ignored. The same table gives the same mix.
    """
    sizes = stored(document_sizes(docs), "sizes")
    return with_copies(sizes, mixing_plan(sizes, weights, most)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
