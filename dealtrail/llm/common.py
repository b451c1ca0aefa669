"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space that separates words: the space and the five ASCII control characters 9 to 13, which
# are also what bytes.split() and bytes.translate() below treat as such.
SPACE = b" \t\n\v\f\r"


def encoded(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The column's texts as UTF-8 bytes; null counts as empty."""
    column = batch.column(batch.schema.get_field_index(name))
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def per_batch(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``df``; it returns columns by name for ``schema``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = fn(batch)
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose (doc_id, xxhash64 of text) is in ``kept``, each such pair once.

    ``kept`` holds columns ``doc_id`` and ``text_hash``. Rows that repeat both the id and the text
    are copies of one document, so one of them stays.
    """
    a = docs.withColumn("_hash", F.xxhash64("text"))
    b = kept.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_kept_hash"))
    joined = a.join(b, a["doc_id"].eqNullSafe(b["_id"]) & (a["_hash"] == b["_kept_hash"]), "left_semi")
    return joined.dropDuplicates(["doc_id", "_hash"]).select(*docs.columns)
