"""First-wins deduplication and the seen-set anti-join.

First wins needs an explicit order: duplicates differ in fields outside the key (a history copy
carries its listing's price per m²), so ``dropDuplicates`` would keep an arbitrary one. The
``row_number() == 1`` window below plans a partial ``WindowGroupLimit`` before the shuffle, so each
map task forwards at most one row per key: a key repeated across a third of the input still
reaches its reducer as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealtrail.functions.fingerprint import record_hash
from dealtrail.schema import ARRIVAL_ORDER, KEY_FIELDS


def first_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """Keep the first row per ``keys`` by ``order`` (ascending); NULL keys compare equal."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).filter("_first = 1").drop("_first")


def dedup_by_hash(deals: DataFrame, order: list[str | Column] = ARRIVAL_ORDER) -> DataFrame:
    """First deal per (neighborhood, record_hash); different keys sharing a hash keep one."""
    return first_per_key(deals, ["neighborhood", "record_hash"], order)


def dedup_by_key(
    deals: DataFrame, order: list[str | Column] = ARRIVAL_ORDER, keys: list[str] = KEY_FIELDS
) -> DataFrame:
    """First deal per (neighborhood, address, deal_date, price, parcel); NULL equals NULL only."""
    return first_per_key(deals, ["neighborhood", *keys], order)


def with_fingerprint(deals: DataFrame, name: str = "fingerprint") -> DataFrame:
    """Add the stored ``record_hash`` or, where it is NULL, the one recomputed from the key."""
    return deals.withColumn(name, F.coalesce(F.col("record_hash"), record_hash(*KEY_FIELDS)))


def store_seen_set(store: DataFrame) -> DataFrame:
    """Distinct (neighborhood, record_hash) of a deal table, NULL hashes recomputed."""
    return (
        with_fingerprint(store.select("neighborhood", "record_hash", *KEY_FIELDS))
        .select("neighborhood", F.col("fingerprint").alias("record_hash"))
        .distinct()
    )


def anti_join_seen(deals: DataFrame, seen: DataFrame) -> DataFrame:
    """Deals whose (neighborhood, record_hash) is not in ``seen``; duplicates among deals stay."""
    return deals.join(seen.select("neighborhood", "record_hash"), ["neighborhood", "record_hash"], "left_anti")
