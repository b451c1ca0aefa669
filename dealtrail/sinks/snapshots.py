"""Saved snapshots of collected deals.

A snapshot of one neighborhood is named ``checkpoint_{name}_{ts}_{n}.json`` and is kept as JSON Lines:
one line per record with its position and fields under the Hebrew headers, and one line per
fingerprint that the collection has seen. A large neighborhood is thus written and read by many
tasks, unlike a single JSON document, which one task would have to hold. The manifest is written
last; a snapshot without a manifest row was not finished and does not count.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.functions.snapshot_names import parse_snapshot_name
from dealtrail.operators.ordering import ordinal_within
from dealtrail.operators.snapshots import field, newest
from dealtrail.schema import ARRIVAL_ORDER, HEBREW_HEADERS, RECORD_FIELDS

RECORD_LINES = "pos bigint, record map<string,string>, file_name string"
HASH_LINES = "record_hash string, file_name string"
MANIFEST = "neighborhood string, version bigint, file_name string, record_count bigint, hash_count bigint"


def snapshot_file_name(neighborhood: Column, ts: datetime, version: int | Column) -> Column:
    """``checkpoint_{neighborhood}_{yyyyMMdd_HHmmss}_{version}.json``."""
    number = (version if isinstance(version, Column) else F.lit(int(version))).cast("string")
    return F.concat(F.lit("checkpoint_"), neighborhood, F.lit(f"_{ts:%Y%m%d_%H%M%S}_"), number, F.lit(".json"))


def as_record(fields: list[str] = RECORD_FIELDS) -> Column:
    """A deal's fields as a record keyed by the Hebrew headers."""
    return F.create_map(*[x for f in fields for x in (F.lit(HEBREW_HEADERS[f]), F.col(f).cast("string"))])


def save_snapshots(records: DataFrame, hashes: DataFrame, path: str) -> DataFrame:
    """Save snapshots from ``records`` (neighborhood, file_name, pos, record) and the fingerprints
    seen by each, ``hashes`` (file_name, record_hash); return their manifest.

    Snapshots are only added, never rewritten.
    """
    spark = records.sparkSession
    (records.select("file_name", "pos", "record").repartitionByRange("file_name", "pos").sortWithinPartitions("file_name", "pos")
        .write.partitionBy("file_name").mode("append").json(f"{path}/records"))
    (hashes.select("file_name", "record_hash").filter("record_hash is not null").distinct().repartitionByRange("file_name", "record_hash")
        .write.partitionBy("file_name").mode("append").json(f"{path}/hashes"))
    names = records.select("file_name").distinct()
    n = _lines(spark, path, "records", RECORD_LINES).join(names, "file_name", "left_semi").groupBy("file_name").agg(F.count(F.lit(1)).alias("record_count"))
    h = _lines(spark, path, "hashes", HASH_LINES).groupBy("file_name").agg(F.count(F.lit(1)).alias("hash_count"))
    name = parse_snapshot_name("file_name")
    manifest = n.join(h, "file_name", "left").select(
        name["neighborhood"].alias("neighborhood"), name["snapshot_num"].alias("version"), "file_name", "record_count",
        F.coalesce("hash_count", F.lit(0)).cast("bigint").alias("hash_count"))
    batch = f"{path}/manifest/batch={uuid.uuid4().hex}"
    manifest.write.parquet(batch)
    return spark.read.schema(MANIFEST).parquet(batch)


def write_snapshots(deals: DataFrame, path: str, version: int, ts: datetime,
                    order: list[str] = ARRIVAL_ORDER, fields: list[str] = RECORD_FIELDS) -> DataFrame:
    """Save every neighborhood's deals as snapshot ``version`` at ``ts``; return the manifest.

    Manifest: neighborhood, version, file_name, record_count, hash_count (distinct non-null
    fingerprints).
    """
    name = snapshot_file_name(F.col("neighborhood"), ts, version).alias("file_name")
    rows = ordinal_within(deals, ["neighborhood"], order, name="_ord").select(
        "neighborhood", name, (F.col("_ord") - 1).alias("pos"), as_record(fields).alias("record"))
    return save_snapshots(rows, deals.select(name, "record_hash"), path)


def _lines(spark: SparkSession, path: str, part: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(f"{path}/{part}")


def saved_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Finished snapshots under ``path``: neighborhood, file_name, snapshot_ts, snapshot_num."""
    name = parse_snapshot_name("file_name")
    return spark.read.schema(MANIFEST).parquet(f"{path}/manifest").select(
        "neighborhood", "file_name", name["snapshot_ts"].alias("snapshot_ts"), name["snapshot_num"].alias("snapshot_num"))


def saved_records(spark: SparkSession, path: str, picks: DataFrame) -> DataFrame:
    """Records of the snapshots in ``picks``: neighborhood, file_name, snapshot_num, pos, record."""
    return _lines(spark, path, "records", RECORD_LINES).join(
        picks.select("neighborhood", "file_name", "snapshot_num"), "file_name").select(
        "neighborhood", "file_name", "snapshot_num", F.col("pos").cast("int").alias("pos"), "record")


def saved_hashes(spark: SparkSession, path: str, picks: DataFrame) -> DataFrame:
    """Fingerprints seen by the snapshots in ``picks``: neighborhood, record_hash."""
    return _lines(spark, path, "hashes", HASH_LINES).join(picks.select("neighborhood", "file_name"), "file_name").select(
        "neighborhood", "record_hash")


def restore_written(spark: SparkSession, path: str) -> DataFrame:
    """Records of each neighborhood's newest saved snapshot: neighborhood, file_name, pos (from 0)
    and the record fields."""
    records = saved_records(spark, path, newest(saved_snapshots(spark, path)))
    return records.select("neighborhood", "file_name", "pos", *[field("record", f).alias(f) for f in RECORD_FIELDS])
