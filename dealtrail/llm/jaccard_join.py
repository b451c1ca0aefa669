"""Exact similarity join of documents by the shingles that they share.

Sets are put in one common random order and cut into blocks by position in it. A set has one block
more than the number of shingles in which it may differ from a linked set, so two linked sets agree in
a whole block at the same position. Index lists therefore hold the sets of equal blocks, and whatever
else shares only some shingles, however frequent these are, is skipped with whole lists.

Sets that meet in a list form families. In a family only one set, the centre, is compared with all
others. The other answers are derived from the centre's: two sets differ in what sets exactly one of them
apart from the centre. These differences are few, and only sets that the centre's answers leave apart are
looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from math import exp

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealtrail.llm.common import encoded, per_batch
from dealtrail.llm.shingles import scrambled, shingle_hashes
from dealtrail.operators.components import connected
from dealtrail.session import stored


# So many document ids (about 50 MB) are broadcast; more are joined by a shuffle.
FEW_IDS = 2_000_000


@lru_cache(maxsize=100_000)
def cuts(size: int, percent: int) -> list[tuple[int, int, int]]:
    """How a set of ``size`` shingles is cut to meet linked sets: (class, blocks, blocks that may be empty).

    Sets of about the same size form a class. A set is in its own class, and in the one below if a set
    there can be similar enough.
    """
    classes, low, high = [], 1, 1
    while True:
        # A set differs from a linked one that is not smaller in at most so many shingles.
        most = (100 - percent) * high // percent
        spare = 1
        for _ in range(30):
            n = most + 1 + spare
            spare = 1 + int(1.2 * n * exp(-low / n))
        classes.append((len(classes), most + 1 + spare if most else 0, spare))
        if size <= high:
            break
        below = high
        low, high = high + 1, max(high + 1, (high + 1) * 3 // 2)
    met = classes[-2:] if len(classes) > 1 and size * percent <= 100 * below else classes[-1:]
    return [x for x in met if x[1]]  # where sets may not differ at all there is nothing to look for


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the index lists that a set of sorted shingle hashes is in.

    Blocks are equal parts of the hashes' range. An empty block tells nothing, so there are some blocks
    to spare. A set with more empty ones than that is also cut in another random order, until one
    order will do; so for two linked sets there is an order in which a filled block agrees.
    """
    out = [np.zeros(0, np.uint64)]
    for k, n, spare in cuts(len(shingles), percent):
        for turn in count():
            x = np.sort(scrambled(shingles ^ np.uint64(turn))) if turn else shingles
            place = (x >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            content = np.add.reduceat(scrambled(x + np.uint64(k * 1_000_003 + turn)), starts)
            out.append(scrambled(content ^ place[starts]))
            if n - len(starts) <= spare:
                break
    return np.concatenate(out)


def shingle_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, a hash that names the set, and its index keys."""
    def index(batch: pa.RecordBatch) -> dict:
        sets = [shingle_hashes(x, words) for x in encoded(batch)]
        return {
            "doc_id": batch.column(0), "text_hash": batch.column(2), "n_shingles": [len(x) for x in sets],
            "set": [xxhash.xxh3_64_intdigest(x.tobytes()) - 2**63 for x in sets],
            "keys": [block_keys(x, percent).view(np.int64) if len(x) else [] for x in sets],
        }

    return per_batch(docs.select("doc_id", "text", F.xxhash64("text")), index, "doc_id bigint, text_hash bigint, n_shingles bigint, `set` bigint, keys array<bigint>")


def _linked(a: str, b: str, differences: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with so many differences are similar enough."""
    return (100 - percent) * (F.col(a) + F.col(b)) >= (100 + percent) * differences


def differences(texts: DataFrame, words: int) -> DataFrame:
    """What sets each member of a family apart from its centre: set, family, size, centre_size, differs.

    ``texts`` has family, part, centre (boolean), set and text; every part of a family holds the
    centre. Rows stream through in order, the centre first, so one set and the centre are in memory.
    Rows that repeat count once.
    """
    schema = "`set` bigint, family bigint, size bigint, centre_size bigint, differs array<bigint>"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, last = np.zeros(0, np.uint64), None
        for batch in batches:
            out = []
            ids = zip(*(batch.column(k).to_pylist() for k in (0, 2, 3)), strict=True)
            for (family, is_centre, name), text in zip(ids, batch.column(4), strict=True):
                if name == last:
                    continue
                last = name
                x = shingle_hashes((text.as_py() or "").encode(), words)
                if is_centre:
                    centre = x
                else:
                    out.append((name, family, len(x), len(centre), np.setxor1d(x, centre, assume_unique=True).view(np.int64)))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)], names=["set", "family", "size", "centre_size", "differs"])

    ordered = texts.select("family", "part", "centre", "set", "text").repartition("family", "part").sortWithinPartitions("family", "part", F.desc("centre"), "set")
    return ordered.mapInArrow(compare, schema)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, part: int = 1000) -> DataFrame:
    """Link documents whose shingle sets have a similarity of at least ``percent`` / 100; return one row
    per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id, the smallest doc_id reachable.

    Null texts and texts without words have no shingles and are linked with nothing. Every row counts
    for itself, also if its id repeats with another text. An empty table gives no rows; other columns
    are ignored. Families are compared with their centre in parts of about ``part`` sets.
    """
    if percent < 75:
        raise ValueError("blocks tell sets apart only at a similarity of 0.75 or more")
    made = stored(shingle_sets(docs, words, percent), "shingle-sets")
    filled = made.filter("n_shingles > 0")
    # One document stands for all with the same set.
    sets = stored(filled.groupBy("set").agg(F.min(F.struct("doc_id", "text_hash")).alias("d")).select("set", "d.*"), "sets")
    entries = filled.select("set", F.explode("keys").alias("key"))
    lists = entries.groupBy("key").agg(F.min("set").alias("first"), F.max("set").alias("last"), F.count(F.lit(1)).alias("n")).filter("first != last")
    met = stored(entries.join(lists, "key").groupBy("set", "first").agg(F.sum("n").alias("weight")), "met")
    found = connected(_links(docs, sets, met, words, percent, part), "linked")
    reached = stored(sets.join(found, sets["set"] == found["id"], "left").select("set", "doc_id", F.coalesce("component", "set").alias("component")), "reached")
    least = reached.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = reached.join(least, "component").select(F.col("set").alias("_set"), "component_id")
    return made.join(names, (made["set"] == names["_set"]) & (made["n_shingles"] > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _links(docs: DataFrame, sets: DataFrame, met: DataFrame, words: int, percent: int, part: int) -> DataFrame:
    """Links (a, b) between sets; over these, every set reaches all that it can reach over any links."""
    families = connected(met.select(F.col("set").alias("a"), F.col("first").alias("b")), "families").withColumnsRenamed({"id": "set", "component": "family"})
    # The set that meets most others, over all its lists, is the most typical one.
    weight = met.groupBy("set").agg(F.sum("weight").alias("weight"))
    centres = stored(families.join(weight, "set").groupBy("family").agg(
        F.max_by("set", F.struct("weight", "set")).alias("centre"), F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts")), "centres")
    members = families.join(centres, "family").join(sets, "set")
    place = ["doc_id", "text_hash", "set", "family"]
    own = members.filter("set != centre").select(*place, F.pmod(F.xxhash64("set"), F.col("parts")).cast("int").alias("part"), F.lit(False).alias("centre"))
    each = members.filter("set = centre").select(*place, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("centre"))
    compared = stored(own.unionByName(each), "compared")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    wanted = compared.select("doc_id").distinct()
    if wanted.count() <= FEW_IDS:  # then other documents' texts need not move
        texts = texts.join(F.broadcast(wanted), "doc_id", "left_semi")
    texts = texts.join(compared, ["doc_id", "text_hash"])
    apart = stored(differences(texts, words).withColumn("near", _linked("size", "centre_size", F.size("differs"), percent)), "differences")
    by_centre = apart.filter("near").join(centres, "family").select(F.col("set").alias("a"), F.col("centre").alias("b"))
    if apart.filter("not near").isEmpty():
        return by_centre
    return _further_links(apart, by_centre, percent)


def _further_links(apart: DataFrame, by_centre: DataFrame, percent: int) -> DataFrame:
    """``by_centre`` and the links of sets that are not near their family's centre.

    If x is such a set and y is linked with x, they have differences from the centre in common: at least
    as many as x has beyond the most in which two linked sets differ, and at least one; and for y, more
    than s / (1 + s) of its own, where s is the least similarity. So they share one of their rarest
    differences. Where the first that they share stands in their order also limits how many can follow.
    """
    open_ = stored(apart.join(apart.filter("not near").select("family").distinct(), "family", "left_semi"), "open-families")
    each = open_.select("family", "set", "near", "size", F.size("differs").alias("n"), F.explode("differs").alias("shingle"))
    often = each.groupBy("family", "shingle").agg(F.count(F.lit(1)).alias("often"), F.min("set").alias("first")).filter("often > 1")
    shared = stored(each.join(often, ["family", "shingle"]), "shared-differences")
    # First, sets meet one of those that share their most frequent difference, such as copies of an
    # edited copy. What is connected then need not be compared again.
    star = shared.filter("not near").groupBy("set").agg(F.max_by("first", F.struct("often", "shingle")).alias("b")).select(F.col("set").alias("a"), "b").filter("a != b")
    group = connected(by_centre.unionByName(_confirmed(star, open_, percent)), "groups")
    placed = shared.join(group, shared["set"] == group["id"], "left").withColumn("component", F.coalesce("component", "set"))
    mine = Window.partitionBy("set")
    # ``left`` counts a difference and those behind it. The ones that no other set has stand in front.
    left = F.count(F.lit(1)).over(mine) - F.row_number().over(mine.orderBy("often", "shingle")) + 1
    ranked = placed.withColumn("left", left)
    needed = F.greatest(F.lit(1), F.col("n") - F.floor((100 - percent) * F.col("size") / percent))
    side = lambda x: ["family", "shingle", *[F.col(c).alias(f"{c}_{x}") for c in ("set", "component", "size", "n", "left")]]
    x = ranked.filter("not near").filter(F.col("left") >= needed).select(*side("a"))
    y = ranked.filter(f"left * (100 + {percent}) > {percent} * n").select(*side("b"))
    pairs = x.join(y, ["family", "shingle"]).filter(
        f"component_a != component_b and {percent} * greatest(size_a, size_b) <= 100 * least(size_a, size_b)"
        f" and (100 + {percent}) * (n_a + n_b - 2 * least(left_a, left_b)) <= (100 - {percent}) * (size_a + size_b)"
    ).select(F.col("set_a").alias("a"), F.col("set_b").alias("b")).distinct()
    return group.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(_confirmed(pairs, open_, percent))


def _confirmed(pairs: DataFrame, apart: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are linked, by their differences from their common centre."""
    side = lambda x: apart.select(F.col("set").alias(x), F.col("size").alias(f"size_{x}"), F.col("differs").alias(f"differs_{x}"))
    both = F.size("differs_a") + F.size("differs_b") - 2 * F.size(F.array_intersect("differs_a", "differs_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(_linked("size_a", "size_b", both, percent)).select("a", "b")
