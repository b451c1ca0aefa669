"""Exact deduplication by content-defined chunk recipes.

Each text, without its white space, is cut where a rolling hash of the last 32 bytes says so, so
equal passages are cut alike wherever they stand. A chunk gets a 64-bit identifier, and a text
becomes its recipe: the ordered list of its chunks' identifiers. Texts are equal when their recipes
are. Only identifiers move between machines; the texts are read once and stay where they are.

Identifiers are verified before they are trusted: distinct chunks are told apart by a 128-bit
digest, and if two different chunks ever share an identifier, recipes are compared by digests.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealtrail.llm.common import SPACE, encoded, per_batch
from dealtrail.session import stored

# Random weight of each byte value in the rolling hash.
_GEAR = np.random.default_rng(20240501).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_ends(data: bytes, average: int = 4096) -> list[int]:
    """End offsets of the content-defined chunks of ``data``; chunks hold at least average/4 bytes
    (but for the last) and at most 8 * average."""
    n, least, most = len(data), average // 4, average * 8
    if n <= least:
        return [n] if n else []
    h = _GEAR[np.frombuffer(data, np.uint8)]
    for k in (1, 2, 4, 8, 16):  # after each step h covers twice as many bytes, the older ones shifted
        h[k:] += h[:-k] << np.uint32(k)
    cuts = np.flatnonzero(h % np.uint32(average) == 0) + 1
    ends, start = [], 0
    for cut in [*cuts.tolist(), n]:
        while cut - start > most:
            start += most
            ends.append(start)
        if cut - start >= least or (cut == n and cut > start):
            ends.append(cut)
            start = cut
    return ends


def recipes(docs: DataFrame, average: int = 4096) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its chunk ids and digests in order, the code
    points of the text and the SHA-256 of the text without white space."""

    def cut(batch: pa.RecordBatch) -> dict:
        out: dict = {"doc_id": batch.column(0), "text_hash": batch.column(2), "n_points": [], "text_sha256": [], "ids": [], "digests": []}
        for raw in encoded(batch):
            data = raw.translate(None, SPACE)
            starts = [0, *(ends := chunk_ends(data, average))]
            digests = [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(starts, ends, strict=False)]
            out["n_points"].append(len(raw.decode("utf-8", "replace")))
            out["text_sha256"].append(hashlib.sha256(data).hexdigest())
            out["digests"].append(digests)
            out["ids"].append([int.from_bytes(x[:8], "little", signed=True) for x in digests])
        return out

    return per_batch(docs.select("doc_id", "text", F.xxhash64("text")), cut,
                     "doc_id bigint, text_hash bigint, n_points bigint, text_sha256 string, ids array<bigint>, digests array<binary>")


def identifiers_clash(made: DataFrame) -> bool:
    """Whether two different chunks of the corpus share an identifier."""
    chunks = made.select(F.explode(F.arrays_zip("ids", "digests")).alias("c")).select("c.ids", "c.digests").distinct()
    return not chunks.groupBy("ids").count().filter("count > 1").isEmpty()


def exact_copies(docs: DataFrame, average: int = 4096, salts: int = 64) -> DataFrame:
    """Find texts that are equal but for white space; return one row per row of ``docs``.

    Columns: doc_id, keep_id (the row that stays: most code points, then smallest doc_id),
    group_size, kept, text_sha256, text_hash (xxhash64 of the original text). Null texts count as
    empty and equal each other; of rows that repeat the same id and text exactly one is kept; an
    empty table gives no rows. Other columns of ``docs`` are ignored.

    Groups are counted per (recipe, salt) first, so a recipe that a third of all rows share is
    spread over ``salts`` parts in every shuffle.
    """
    made = stored(recipes(docs, average).withColumn("row", F.monotonically_increasing_id()), "recipes")
    key = "digests" if identifiers_clash(made) else "ids"
    rows = made.select(
        "doc_id", "n_points", "text_sha256", "text_hash", F.col(key).alias("recipe"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
        # Rows that repeat both id and text differ in their number only.
        F.struct((-F.col("n_points")).alias("n"), "doc_id", "row").alias("place"),
    )
    parts = rows.groupBy("recipe", "salt").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    whole = Window.partitionBy("recipe")
    groups = parts.select(
        F.col("recipe").alias("_recipe"), F.col("salt").alias("_salt"),
        F.sum("n").over(whole).alias("group_size"), F.min("first").over(whole).alias("keep"),
    )
    joined = rows.join(groups, (rows["recipe"] == groups["_recipe"]) & (rows["salt"] == groups["_salt"]))
    return joined.select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("place") == F.col("keep")).alias("kept"), "text_sha256", "text_hash",
    )
