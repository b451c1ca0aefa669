"""Near-duplicate documents by an LSH forest over MinHash signatures.

Texts become sets of word shingles. Copies with equal sets are put together first. The signatures
of the distinct sets are then sorted in several orders, each starting at another component. In a
sorted order, documents next to each other share the longest prefix, so a crowded region is told
apart by deeper prefixes and a sparse one by shallow ones, without a fixed depth. Neighbours whose
signatures agree well enough are joined into families, and within a family links are confirmed on
the full shingle sets. Texts move twice at most: read for the signature, and sent to their family.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealtrail.llm.common import encoded, per_batch
from dealtrail.llm.shingles import Shingler
from dealtrail.operators.components import connected
from dealtrail.session import stored

COMPONENTS, ORDERS = 128, 16
_FACTORS = np.random.default_rng(20240502).integers(0, 2**63, COMPONENTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One byte for each of 128 MinHash functions: equal sets agree in all, others in about their
    similarity's share."""
    least = np.full(COMPONENTS, 2**64 - 1, np.uint64)
    for k in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[k : k + 2048, None] * _FACTORS).min(axis=0), out=least)
    return (least * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)).astype(np.uint8)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, a 128-bit hash of the shingle set and its signature."""
    def sign(batch: pa.RecordBatch) -> dict:
        shingler = Shingler(words)
        sets = [shingler(x) for x in encoded(batch)]
        return {
            "doc_id": batch.column(0), "text_hash": batch.column(2), "n_shingles": [len(x) for x in sets],
            "set_hash": [xxhash.xxh3_128_digest(x.tobytes()) for x in sets],
            "signature": [signature(x).tobytes() for x in sets],
        }

    return per_batch(docs.select("doc_id", "text", F.xxhash64("text")), sign,
                     "doc_id bigint, text_hash bigint, n_shingles bigint, set_hash binary, signature binary")


def neighbours(signed: DataFrame, agree: float, reach: int = 3) -> DataFrame:
    """Pairs (a, b) that stand within ``reach`` rows of each other in one of the sorted orders and
    agree in at least that share of their signatures."""
    step = COMPONENTS // ORDERS
    turned = signed.select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("turn")).select(
        "doc_id", "turn", F.expr(f"concat(substring(signature, turn * {step} + 1), substring(signature, 1, turn * {step}))").alias("key"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, turns, keys = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros((0, COMPONENTS), np.uint8)
        for batch in batches:
            new = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, COMPONENTS)
            ids = np.concatenate([ids[-reach:], batch.column(0).to_numpy()])
            turns = np.concatenate([turns[-reach:], batch.column(1).to_numpy()])
            keys = np.concatenate([keys[-reach:], new])
            for k in range(1, min(reach, len(ids) - 1) + 1):
                same = np.flatnonzero(((keys[k:] == keys[:-k]).mean(axis=1) >= agree) & (turns[k:] == turns[:-k]))
                yield pa.RecordBatch.from_arrays([pa.array(ids[same]), pa.array(ids[same + k])], names=["a", "b"])

    return turned.orderBy("turn", "key", "doc_id").mapInArrow(compare, "a bigint, b bigint").distinct()


def confirmed(ids: list[int], sets: list[np.ndarray], percent: int) -> list[int]:
    """For each document the smallest id that it reaches over links of at least ``percent`` similarity.

    Every pair that could be linked is compared on its full sets unless its documents are connected
    already. Documents close to most others come first, since they connect most of a family.
    Linked documents have one of their rarest shingles in common, so only such pairs are compared.
    """
    order = np.arange(len(ids))
    group = order.copy()
    sizes = np.array([len(x) for x in sets])
    signs = np.stack([signature(x) for x in sets])
    shingles, often = np.unique(np.concatenate(sets), return_counts=True)
    rarest = []
    for x in sets:
        at = np.searchsorted(shingles, x)
        rarest.append(at[np.argsort(often[at], kind="stable")[: len(x) - (percent * len(x) + 99) // 100 + 1]])
    held = np.concatenate(rarest)
    holders = np.repeat(order, [len(x) for x in rarest])[np.argsort(held, kind="stable")]
    ends = np.cumsum(np.bincount(held, minlength=len(shingles)))
    centre = np.array([np.bincount(c, minlength=256).argmax() for c in signs.T], np.uint8)
    for h in np.argsort(-(signs == centre).sum(axis=1), kind="stable").tolist():
        near = (group != group[h]) & (np.minimum(sizes, sizes[h]) * 100 >= percent * np.maximum(sizes, sizes[h]))
        if not near.any():
            continue
        shares = np.zeros(len(ids), bool)
        for k in rarest[h].tolist():
            shares[holders[ends[k - 1] if k else 0 : ends[k]]] = True
        others = np.flatnonzero(near & shares)
        if not len(others):
            continue
        joined = np.concatenate([sets[k] for k in others])
        at = np.minimum(np.searchsorted(sets[h], joined), sizes[h] - 1)
        both = np.add.reduceat((sets[h][at] == joined).astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
        for k in others[100 * both >= percent * (sizes[others] + sizes[h] - both)].tolist():
            group[group == group[k]] = group[h]
    least_id = {}
    for k, g in enumerate(group.tolist()):
        least_id[g] = min(ids[k], least_id.get(g, ids[k]))
    return [least_id[g] for g in group.tolist()]


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, block: int = 4096, hubs: int = 16, salts: int = 64) -> DataFrame:
    """Link documents whose shingle sets have a similarity of at least ``percent`` / 100; return one
    row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept, text_hash.

    ``component_id`` is the smallest doc_id reachable over links; the document with that id is kept.
    Null texts and texts without words have no shingles and are linked with nothing. Rows that
    repeat an id and its text are one document of the graph; rows that repeat an id with another text are
    documents of their own. An empty table gives no rows.

    A family of more than ``block`` documents is compared in several tasks. The ``hubs`` documents
    nearest to the family's typical signature go to all of them and connect what belongs together.
    Documents that are still apart from a hub after that are compared with all documents of their
    family that could be linked with them, so the result does not depend on ``block``.
    """
    signed = stored(signatures(docs, words), "signatures")
    if not signed.groupBy("doc_id").agg(F.min("text_hash").alias("a"), F.max("text_hash").alias("b")).filter("doc_id is not null and a != b").isEmpty():
        return _with_own_ids(docs, signed, lambda d: near_copies(d, words, percent, block, hubs, salts))
    rows = signed.select(
        "doc_id", "n_shingles", "text_hash", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
        # Documents without shingles are groups of their own.
        F.when(F.col("n_shingles") > 0, F.col("set_hash")).otherwise(F.concat(F.lit("none "), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary")).alias("same"))
    parts = rows.groupBy("same", "salt").agg(F.min("doc_id").alias("first"))
    parts = stored(parts.select(F.col("same").alias("_same"), F.col("salt").alias("_salt"), "first",
                                F.min("first").over(Window.partitionBy("same")).alias("copy_of")), "copies")
    # One document stands for all with the same set.
    first = parts.filter("first = copy_of").select(F.col("copy_of").alias("id")).distinct()
    distinct = signed.filter("n_shingles > 0 and doc_id is not null").join(first, signed["doc_id"] == first["id"], "left_semi")

    pairs = stored(neighbours(distinct.select("doc_id", "signature"), percent / 100 - 0.2), "neighbours")
    families = connected(pairs, "families")
    members = stored(_blocks(families, distinct, block, hubs), "members")
    texts = docs.select("doc_id", "text").join(members, "doc_id")

    def link(key: tuple, table: pa.Table) -> pa.Table:
        shingler = Shingler(words)
        ids = dict(zip(table["doc_id"].to_pylist(), table["text"].cast(pa.binary()).to_pylist(), strict=True))
        found = confirmed([*ids], [shingler(x) for x in ids.values()], percent)
        return pa.table({"doc_id": pa.array([*ids], pa.int64()), "component": pa.array(found, pa.int64())})

    linked = stored(texts.groupBy("family", "block").applyInArrow(link, "doc_id bigint, component bigint"), "links")
    if not members.filter("block > 0").isEmpty():  # parts of large families meet in their hubs, then in what sets them apart from these
        links = linked.select(F.col("doc_id").alias("a"), F.col("component").alias("b"))
        apart = stored(_apart(docs, members, connected(links, "met"), words, percent), "apart")
        merged = connected(links.unionByName(_linked_pairs(apart, docs, words, percent)), "merged")
        linked = merged.select(F.col("id").alias("doc_id"), "component")
    found = linked.filter("component < doc_id")
    parts = parts.join(found, parts["copy_of"] == found["doc_id"], "left").select(
        "_same", "_salt", F.coalesce("component", "copy_of").alias("component_id"))
    return rows.join(parts, (rows["same"] == parts["_same"]) & (rows["salt"] == parts["_salt"])).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash")


def _with_own_ids(docs: DataFrame, signed: DataFrame, link: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``link`` applied to documents with an id for each distinct (doc_id, text), told in terms of doc_id."""
    nodes = stored(signed.filter("doc_id is not null").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
                   .withColumn("node", F.monotonically_increasing_id()), "nodes")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    own = texts.join(nodes, (texts["doc_id"] == nodes["_id"]) & (texts["text_hash"] == nodes["_hash"]), "left")
    found = stored(link(own.select(F.col("node").alias("doc_id"), "text")), "linked-nodes")
    found = found.join(nodes, found["doc_id"] == nodes["node"], "left").select("_id", "n_shingles", F.col("component_id").alias("_component"), "text_hash")
    least = found.groupBy("_component").agg(F.min("_id").alias("component_id")).withColumnRenamed("_component", "_of")
    return found.join(least, found["_component"].eqNullSafe(least["_of"])).select(
        F.col("_id").alias("doc_id"), "n_shingles", "component_id", F.col("_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash")


def _blocks(families: DataFrame, signed: DataFrame, block: int, hubs: int) -> DataFrame:
    """doc_id, family, block: which documents are compared together."""
    size = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("n"))
    f = families.join(size, "component").select(
        F.col("id").alias("doc_id"), F.col("component").alias("family"), "n", F.pmod(F.xxhash64("id"), F.col("n")).cast("int").alias("block"))
    members = f.select("doc_id", "family", "block")
    large = f.filter("n > 1")
    if large.isEmpty():
        return members
    large = stored(large.join(signed.select("doc_id", "signature"), "doc_id"), "large")
    # The typical signature of each large family: its most frequent value in every component.
    values = large.select("family", F.posexplode(F.expr(f"transform(sequence(1, {COMPONENTS}), i -> hex(substring(signature, i, 1)))")))
    best = values.groupBy("family", "pos", "col").count().groupBy("family", "pos").agg(F.max_by("col", "count").alias("v"))
    typical = best.groupBy("family").agg(F.expr("transform(array_sort(collect_list(struct(pos, v))), x -> x.v)").alias("typical"))
    near = F.expr(f"size(filter(sequence(1, {COMPONENTS}), i -> hex(substring(signature, i, 1)) = typical[i - 1]))")
    score = large.join(typical, "family").select("family", "n", "doc_id", near.alias("near"), F.pmod(F.xxhash64("doc_id"), F.lit(64)).alias("part"))
    for key in (["family", "part"], ["family"]):  # first within parts of a family, then over the rest
        score = score.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("near"), "doc_id"))).filter(F.col("rank") <= hubs)
    everywhere = score.select("doc_id", "family", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("block"))
    return members.unionByName(everywhere).distinct()


def _apart(docs: DataFrame, members: DataFrame, met: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of large families that are not connected yet and could be linked; no link is left out.

    One hub of each family is its centre, and a document is described by the shingles in which it
    differs from the centre. All documents were compared with the centre. So of two linked documents
    in different components, at least one, x, is not linked with the centre, and then the other, y,
    shares more than s / (1 + s) of its differences with x, where s is the least similarity. Such
    pairs have one of their rarest differences in common. What the whole family has in common plays
    no part, so few other pairs are found.
    """
    place = members.groupBy("doc_id", "family").agg((F.max("block") > F.min("block")).alias("hub"))
    place = place.join(met, place["doc_id"] == met["id"], "left").select("doc_id", "family", "hub", F.coalesce("component", "doc_id").alias("component"))
    centres = place.filter("hub").groupBy("family").agg(F.min_by("component", "doc_id").alias("inside"), F.min("doc_id").alias("centre"))
    place = stored(place.join(centres, "family").select("doc_id", "family", "centre", "component", (F.col("component") != F.col("inside")).alias("outside")), "places")
    place = place.join(place.filter("outside").select("family").distinct(), "family", "left_semi")
    texts = docs.select("doc_id", "text").dropDuplicates(["doc_id"])
    centre_texts = texts.select(F.col("doc_id").alias("centre"), F.col("text").alias("centre_text")).join(place.select("centre").distinct(), "centre")

    def differences(batch: pa.RecordBatch) -> dict:
        shingler, centres = Shingler(words), {}
        sets = [shingler(x) for x in encoded(batch)]
        for centre, text in zip(batch.column("centre").to_pylist(), batch.column("centre_text"), strict=True):
            if centre not in centres:
                centres[centre] = shingler(text.as_py().encode())
        differs = [np.setxor1d(x, centres[c], assume_unique=True).view(np.int64) for x, c in zip(sets, batch.column("centre").to_pylist(), strict=True)]
        return {c: batch.column(c) for c in ("doc_id", "family", "component", "outside")} | {"size": [len(x) for x in sets], "differs": differs}

    found = stored(per_batch(texts.join(place, "doc_id").join(centre_texts, "centre"), differences,
                             "doc_id bigint, family bigint, component bigint, outside boolean, size bigint, differs array<bigint>"), "differences")
    each = found.select("doc_id", "family", "component", "outside", "size", F.size("differs").cast("bigint").alias("n"), F.explode("differs").alias("shingle"))
    often = each.groupBy("family", "shingle").agg(F.count(F.lit(1)).alias("often"))
    # ``left``: how many differences a pair can share at most if this is the rarest one that it shares.
    rarest = F.row_number().over(Window.partitionBy("doc_id").orderBy("often", "shingle"))
    each = stored(each.join(often, ["family", "shingle"]).withColumn("left", F.col("n") - rarest + 1).filter("often > 1"), "rarest")
    side = lambda x: [F.col(c).alias(f"{x}_{c}") for c in ("component", "size", "n", "left")]
    a = each.filter("outside").select("family", "shingle", F.col("doc_id").alias("a"), *side("a"))
    b = each.filter(f"left * (100 + {percent}) > {percent} * n").select("family", "shingle", F.col("doc_id").alias("b"), *side("b"))
    return a.join(b, ["family", "shingle"]).filter(
        f"a_component != b_component and {percent} * greatest(a_size, b_size) <= 100 * least(a_size, b_size)"
        f" and 2 * {percent} * least(a_left, b_left) >= {percent} * (a_n + b_n) - (100 - {percent}) * least(a_size, b_size)",
    ).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _linked_pairs(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    a, b = (docs.select(F.col("doc_id").alias(x), F.col("text").alias(f"{x}_text")).dropDuplicates([x]) for x in "ab")

    def compare(batch: pa.RecordBatch) -> dict:
        shingler = Shingler(words)
        same = []
        for x, y in zip(encoded(batch, "a_text"), encoded(batch, "b_text"), strict=True):
            x, y = shingler(x), shingler(y)
            both = len(np.intersect1d(x, y, assume_unique=True))
            same.append(100 * both >= percent * (len(x) + len(y) - both))
        kept = batch.filter(pa.array(same))
        return {"a": kept.column("a"), "b": kept.column("b")}

    return per_batch(pairs.join(a, "a").join(b, "b").select("a", "b", "a_text", "b_text"), compare, "a bigint, b bigint")
