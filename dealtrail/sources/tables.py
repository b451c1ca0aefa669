"""The stored tables of a collection, one Parquet dataset each under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables written by capture runs and by earlier exports.
TABLES = (
    "areas",
    "capture_runs",
    "page_captures",
    "row_captures",
    "panel_captures",
    "deal_store",
    "snapshot_files",
    "export_files",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``.

    Parquet keeps filters and column pruning at the scan, so callers select and filter freely.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
