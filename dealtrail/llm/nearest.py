"""Nearest neighbours by inner product with randomly rotated one-bit codes.

A vector is turned by a random rotation and kept as the signs of its components, packed into bits,
with two numbers: its length and how well the signs follow it. They give an estimate of any inner
product and a bound on its error. For each query the vectors with the best estimates are compared exactly,
on the original vectors; their k-th best product is a floor that only vectors with a higher upper
bound can pass, and those are compared exactly too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rotation(size: int, seed: int = 0) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng((seed, size)).standard_normal((size, size)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def codes(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the turned vectors, their lengths, and each unit vector's product with its
    own signs (scaled to length 1)."""
    unit, length = scaled(vectors)
    turned = unit.astype(np.float32) @ turn
    follow = np.abs(turned).sum(axis=1) / (np.linalg.norm(turned, axis=1) * turned.shape[1] ** 0.5)
    return np.packbits(turned >= 0, axis=1), length, follow


def scaled(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors at length 1, and their lengths, in double precision and without overflow on the way."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    unit = vectors / largest
    length = np.linalg.norm(unit, axis=1, keepdims=True)
    return unit / length, (length * largest)[:, 0]


def products(a: np.ndarray, b: np.ndarray, row: np.ndarray, col: np.ndarray) -> np.ndarray:
    """Inner products of columns ``row`` of ``a`` and ``col`` of ``b``, added up in order of
    components, so that equal vectors get equal products."""
    total = np.zeros(len(row))
    for x, y in zip(a, b, strict=True):
        total += x[row] * y[col]
    return total


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, spread: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, vector position, inner product) of each query's ``k`` best, ties to smaller ids.

    ``spread`` is the width of the error bounds in standard deviations.
    """
    size = vectors.shape[1]
    turn = rotation(size)
    bits, length, follow = codes(vectors, turn)
    signs = (np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1) / size**0.5
    # Estimates are in units of the longest vector and of the query, so that they fit single precision.
    longest = length.max()
    share = length / longest
    kind = np.float32 if share.min() > 1e-30 else np.float64
    signs = signs.astype(kind) * (share / follow).astype(kind)[:, None]
    error = (share * (np.sqrt(np.maximum(0, 1 - follow**2)) / follow * spread / max(1, size - 1) ** 0.5 + 1e-5)).astype(kind)
    by_component = np.ascontiguousarray(vectors.T)
    first = 8 * k
    out = []
    for at in range(0, len(queries), 128):
        q = queries[at : at + 128]
        components = np.ascontiguousarray(q.T)
        unit, query_length = scaled(q)
        guess = (unit.astype(np.float32) @ turn).astype(kind) @ signs.T
        own = query_ids[at : at + 128, None] == ids
        guess[own] = -np.inf
        floor = np.full((len(q), 1), -np.inf)
        if len(ids) > first:
            col = np.argpartition(guess, -first, axis=1)[:, -first:]
            row = np.repeat(np.arange(len(q)), first)
            exact = np.where(own[row, col.ravel()], -np.inf, products(components, by_component, row, col.ravel()))
            floor = np.partition(exact.reshape(-1, first), -k, axis=1)[:, -k, None]
        guess += error
        row, col = np.nonzero((guess >= (floor / query_length[:, None] / longest).astype(kind)) & ~own)
        exact = products(components, by_component, row, col)
        best = exact >= floor[row, 0]
        row, col, exact = row[best], col[best], exact[best]
        order = np.lexsort((ids[col], -exact, row))
        row, col, exact = row[order], col[order], exact[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        out.append((row[best] + at, col[best], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null or zero and has only finite components; adds ``size``.

    Of rows that repeat an id, the one with the smallest vector counts, by the order of components.
    """
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
        "and exists(embedding, x -> x != 0)").groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("size", F.size("embedding"))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, spread: float = 3.5, query_block: int = 1024, block: int = 16384) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank (from 1),
    vec_id, score (in double precision). A query's own id is left out.

    Both inputs have vec_id and embedding. Null, zero and non-finite vectors take no part, and only
    vectors of equal size are compared. Rows that repeat an id count once (see :func:`usable`). Fewer candidates than ``k`` give fewer rows. All queries
    meet all vectors, in blocks of bounded size that tasks work through independently.
    """
    q, v = usable(queries), usable(vectors)
    nq, nv = max(1, -(-q.count() // query_block)), max(1, -(-v.count() // block))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = q.withColumn("q", part(nq)).withColumn("v", every(nv)).groupBy("size", "q", "v")
    right = v.withColumn("v", part(nv)).withColumn("q", every(nq)).groupBy("size", "q", "v")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table["vec_id"].to_numpy(), values.reshape(table.num_rows, -1)

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        if not a.num_rows or not b.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        (query_ids, x), (ids, y) = matrix(a), matrix(b)
        row, col, score = search(x, query_ids, y, ids, k, spread)
        return pa.table({"query_id": query_ids[row], "vec_id": ids[col], "score": score})

    found = left.cogroup(right).applyInArrow(compare, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
