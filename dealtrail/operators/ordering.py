"""Ordinals within groups without sending a whole group to one task.

``row_number()`` over a window partitioned by a group sorts each group in a single task, which
stalls when one neighborhood holds a large share of the rows. Here rows are counted per value of the
leading order column, the counts become offsets, and only rows that share that value are sorted
together. For deals that is one capture run, whose size pagination bounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordinal_within(df: DataFrame, group: list[str], order: list[str], name: str = "ordinal") -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``group`` by ``order`` ascending.

    Rows equal in group and order get consecutive ordinals in no fixed order among themselves.
    """
    keys = [*group, order[0]]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy(order[0]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = df.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)])
    return local.join(offsets, same).select(*df.columns, (F.col("_offset") + F.col("_place")).cast("bigint").alias(name))
