"""Set operations on deal tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; a column absent from a frame is NULL there; no dedup."""
    if not frames:
        raise ValueError("no frames to combine")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
