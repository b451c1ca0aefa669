"""Packing token pieces into sequences of fixed capacity by best-two-fit.

A sequence is filled greedily, longest piece first; then its smallest piece is replaced by two
unpacked ones if they fill the gap more tightly. What happens next depends only on how many pieces
of each length are left, so the plan is worked out on a histogram of lengths, whose size is the
capacity whatever the corpus, and each pattern found is used as often as the counts allow. Spark
then numbers the pieces of each length and looks up every piece's place.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dealtrail.llm.common import per_batch
from dealtrail.llm.tokens import encoder
from dealtrail.session import stored


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of each text and ``end_id``, cut into pieces of at most ``capacity`` ids.

    Returns doc_id, piece, start, length and ids_crc32 (CRC-32 of the ids as little-endian unsigned
    32-bit integers). A null text counts as empty and gives one piece that holds only ``end_id``.
    """
    end, step = end_id.to_bytes(4, "little"), capacity * 4

    def cut(batch: pa.RecordBatch) -> dict:
        out: dict = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32")}
        texts = [x or "" for x in batch.column(1).to_pylist()]
        for k in range(0, len(texts), 200):
            for doc_id, ids in zip(batch.column(0)[k : k + 200].to_pylist(), encoder(tokenizer).encode(texts[k : k + 200]), strict=True):
                data = ids + end
                for piece, at in enumerate(range(0, len(data), step)):
                    part = data[at : at + step]
                    for name, v in zip(out, (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)), strict=True):
                        out[name].append(v)
        return out

    return per_batch(docs.select("doc_id", "text"), cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_two_fit(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns (piece lengths, number of sequences) that pack ``counts[n]`` pieces of each length n."""
    left, capacity, patterns = counts.astype(np.int64), len(counts) - 1, []
    lengths = np.arange(capacity + 1)
    left[0] = 0
    while left.any():
        pattern, gap = [], capacity
        while gap and (fits := np.flatnonzero(left[: gap + 1])).size:
            pattern.append(int(fits[-1]))
            left[fits[-1]] -= 1
            gap -= pattern[-1]
        if gap and left.any():
            room = gap + pattern[-1]
            # nearest[n]: the longest unpacked piece of at most n; a second copy is checked below.
            nearest = np.maximum.accumulate(np.where(left > 0, lengths, 0))
            first = np.flatnonzero(left[:room])
            second = nearest[room - first]
            sums = np.where((second > 0) & ((second != first) | (left[first] > 1)), first + second, 0)
            if sums.size and sums.max() > pattern[-1]:
                k = int(sums.argmax())
                left[pattern.pop()] += 1
                pattern += sorted((int(first[k]), int(second[k])), reverse=True)
                left[pattern[-1]] -= 1
                left[pattern[-2]] -= 1
        used, need = np.unique(pattern, return_counts=True)
        more = int((left[used] // need).min())
        left[used] -= more * need
        patterns.append((pattern, more + 1))
    return patterns


def places(patterns: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset) sorted by length and rank: the pieces of a
    length from that rank on go to that sequence and the following ones, at that offset."""
    rows, taken, sequence = [], {}, 0
    for pattern, times in patterns:
        offset = 0
        for n in pattern:
            rows.append((n, taken.get(n, 0), sequence, offset))
            taken[n] = taken.get(n, 0) + times
            offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 2048, buckets: int = 256) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length and any others).

    ``pieces`` must be stored, since it is read twice. Lengths are from 1 to ``capacity``. Sequences
    are gapless from offset 0. Repeated rows are packed as often as they stand there.

    The driver receives at most ``capacity * buckets`` counts. Pieces are numbered within their
    length and one of ``buckets`` hash buckets, so a length that a third of all pieces share is
    numbered by many tasks.
    """
    rows = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).cast("int"))
    counts = np.zeros((capacity + 1, buckets), np.int64)
    for r in rows.groupBy("length", "_bucket").count().collect():
        counts[r[0], r[1]] = r[2]
    before = np.cumsum(counts, axis=1) - counts
    plan = places(best_two_fit(counts.sum(axis=1)))
    shared = pieces.sparkSession.sparkContext.broadcast((before, plan, plan[:, 0] << 44 | plan[:, 1]))

    def place(batches):
        before, plan, keys = shared.value
        for batch in batches:
            length, bucket, rank = (batch.column(batch.schema.get_field_index(n)).to_numpy(zero_copy_only=False) for n in ("length", "_bucket", "_rank"))
            rank = before[length, bucket] + rank - 1
            row = np.searchsorted(keys, length << 44 | rank, "right") - 1
            found = plan[row]
            columns = [*batch.columns[:-2], pa.array(found[:, 2] + rank - found[:, 1]), pa.array(found[:, 3])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-2], "sequence_id", "offset"])

    order = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = rows.withColumn("_rank", F.row_number().over(order).cast("bigint"))
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack whole documents (doc_id, text) into sequences of at most ``capacity`` token ids.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Only
    documents longer than ``capacity`` are cut. An empty table gives no rows; other columns of
    ``docs`` are ignored; rows that repeat an id are documents of their own.
    """
    return pack(stored(token_pieces(docs, tokenizer, capacity, end_id), "pieces"), capacity)
