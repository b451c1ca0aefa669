"""Jobs over exported per-neighborhood CSV files: scan, source tags, combining and its audit.

Combining stacks every ``.csv`` file of a folder, aligned by column name (absent columns NULL),
with the neighborhood taken from each file name. Rows keep their fields as a map from header to
value, so files with different or reordered headers combine without a per-layout scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealtrail.schema import HEBREW_HEADERS, NEIGHBORHOOD_HEADER
from dealtrail.sources.csv_text import csv_files, csv_headers, csv_rows
from dealtrail.sources.tables import read_table

# Hebrew headers of the four key fields, in key order.
KEY_HEADERS = [HEBREW_HEADERS[k] for k in ("address", "deal_date", "price", "parcel")]

LONG_PATTERN = r"^-?(0|[1-9][0-9]*)\z"
DOUBLE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files")


def source_tag(file_name: Column | str) -> Column:
    """Neighborhood of an export file: its name without the last extension, taken literally."""
    n = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_replace(n, r"\.[^.]*$", "")


def csv_dir_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every data record of every ``.csv`` export file, fields keyed by the file's own header."""
    return csv_rows(_files(spark, folder)).select("file_path", "line_no", "fields")


def tag_source_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each exported CSV row tagged with the neighborhood taken from its file name."""
    return csv_rows(_files(spark, folder)).select("file_path", "line_no", source_tag("file_name").alias("neighborhood"))


def combine_exports(files: DataFrame) -> DataFrame:
    """Rows of all ``.csv`` files of each folder: ``folder``, ``file_path``, ``file_name``,
    ``line_no``, ``fields`` (without any neighborhood column) and ``neighborhood`` from the name.
    """
    rows = csv_rows(files)
    return rows.select(
        "folder", "file_path", "file_name", "line_no",
        F.map_filter("fields", lambda k, v: k != NEIGHBORHOOD_HEADER).alias("fields"),
        source_tag("file_name").alias("neighborhood"),
    )


def folder_columns(files: DataFrame) -> DataFrame:
    """Per folder, its combined column list: first-seen order over files sorted by name, the
    neighborhood column last. Built from headers only (one row per file)."""
    h = csv_headers(files).select("folder", "file_name", F.posexplode("header").alias("pos", "column"))
    first = (
        h.filter(F.col("column") != NEIGHBORHOOD_HEADER)
        .groupBy("folder", "column")
        .agg(F.min(F.struct("file_name", "pos")).alias("_first"))
    )
    ordered = first.groupBy("folder").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_first"), F.col("column")))).alias("_cols")
    )
    return ordered.select(
        "folder",
        F.concat(F.transform("_cols", lambda c: c["column"]), F.array(F.lit(NEIGHBORHOOD_HEADER))).alias("columns"),
    )


def combined_rows(files: DataFrame) -> DataFrame:
    """Rows of :func:`combine_exports` with one field per column of the folder: ``""`` where empty and
    NULL where the row's file has no such column."""
    names = folder_columns(files).select("folder", F.array_remove("columns", NEIGHBORHOOD_HEADER).alias("_names"))
    aligned = F.map_from_arrays("_names", F.transform("_names", lambda c: F.col("fields")[c]))
    return combine_exports(files).join(names, "folder").select(
        "folder", "file_name", "line_no", aligned.alias("fields"), "neighborhood")


def combine_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files of each export folder as one table, aligned by column name."""
    return combined_rows(_files(spark, folder))


def header_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct header layouts of the exported CSV files and how many files use each."""
    h = csv_headers(_files(spark, folder))
    variants = h.groupBy("header").agg(F.count(F.lit(1)).alias("files"))
    same_set = F.count(F.lit(1)).over(Window.partitionBy(F.array_sort("header"))) > 1
    return variants.select("header", "files", same_set.alias("same_set_as_other"))


def combine_audit(files: DataFrame) -> DataFrame:
    """Per ``.csv`` file of each folder: its rows, the folder's file count, rows in and rows out."""
    listing = csv_files(files).select("folder", "file_name", "file_path")
    rows = combine_exports(files)
    per_file = rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
    out_rows = rows.groupBy("folder").agg(F.count(F.lit(1)).alias("total_out"))
    names = (
        csv_headers(files)
        .select("folder", F.explode("header").alias("c"))
        .groupBy("folder")
        .agg(F.collect_set("c").alias("_names"))
    )
    n_columns = F.size(F.array_union("_names", F.array(F.lit(NEIGHBORHOOD_HEADER))))
    by_folder = Window.partitionBy("folder")
    audited = (
        listing.join(per_file, "file_path", "left")
        .withColumn("rows", F.coalesce("rows", F.lit(0)))
        .withColumn("files", F.count(F.lit(1)).over(by_folder))
        .withColumn("total_in", F.sum("rows").over(by_folder))
        .join(out_rows, "folder", "left")
        .join(names, "folder", "left")
    )
    return audited.select(
        "folder", "file_name", F.col("rows").cast("bigint").alias("rows"), F.col("files").cast("bigint").alias("files"),
        F.col("total_in").cast("bigint").alias("total_in"),
        F.coalesce("total_out", F.lit(0)).cast("bigint").alias("total_out"),
        F.coalesce(n_columns, F.lit(1)).cast("int").alias("n_columns"),
    )


def combine_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of combining each export folder: rows per file, file count, totals, column count."""
    return combine_audit(_files(spark, folder))


def infer_types(files: DataFrame) -> DataFrame:
    """One type per combined column over all folders: long, double or string; empties do not vote."""
    rows = combine_exports(files)
    values = rows.select(F.explode("fields").alias("column_name", "value")).unionByName(
        rows.select(F.lit(NEIGHBORHOOD_HEADER).alias("column_name"), F.col("neighborhood").alias("value"))
    )
    filled = F.col("value").isNotNull() & (F.col("value") != "")
    stats = values.groupBy("column_name").agg(
        F.count_if(filled).alias("non_empty"),
        F.count_if(filled & ~F.col("value").rlike(LONG_PATTERN)).alias("_not_long"),
        F.count_if(filled & ~F.col("value").rlike(DOUBLE_PATTERN)).alias("_not_double"),
    )
    names = csv_headers(files).select(F.explode("header").alias("column_name")).filter(
        F.col("column_name") != NEIGHBORHOOD_HEADER
    ).unionByName(csv_headers(files).select(F.lit(NEIGHBORHOOD_HEADER).alias("column_name"))).distinct()
    t = (
        F.when(F.coalesce("_not_long", F.lit(0)) == 0, "long")
        .when(F.col("_not_double") == 0, "double")
        .otherwise("string")
    )
    return names.join(stats, "column_name", "left").select(
        "column_name", t.alias("inferred_type"), F.coalesce("non_empty", F.lit(0)).cast("bigint").alias("non_empty")
    )


def infer_types_job(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type of each combined export column over the whole dataset."""
    return infer_types(_files(spark, folder))


def typed_combined(files: DataFrame) -> DataFrame:
    """Combined rows with the per-column types of :func:`infer_types` applied to ``fields``.

    Returns ``folder``, ``file_path``, ``line_no``, ``neighborhood`` and ``longs``, ``doubles`` and
    ``strings`` maps by inferred type; empty values are NULL.
    """
    types = infer_types(files).select("column_name", "inferred_type")
    rows = combine_exports(files)
    cells = rows.select("folder", "file_path", "line_no", "neighborhood", F.explode("fields").alias("column_name", "value"))
    typed = cells.join(types, "column_name").withColumn(
        "value", F.when(F.col("value") != "", F.col("value"))
    )
    return typed.groupBy("folder", "file_path", "line_no", "neighborhood").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("inferred_type") == "long", F.struct("column_name", F.col("value").try_cast("bigint"))))).alias("longs"),
        F.map_from_entries(F.collect_list(F.when(F.col("inferred_type") == "double", F.struct("column_name", F.col("value").try_cast("double"))))).alias("doubles"),
        F.map_from_entries(F.collect_list(F.when(F.col("inferred_type") == "string", F.struct("column_name", "value")))).alias("strings"),
    )


def cross_neighborhood_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deal keys appearing under two or more neighborhood tags of the combined exports."""
    rows = combine_exports(_files(spark, folder))
    keys = rows.select(
        *[F.col("fields")[h].alias(n) for h, n in zip(KEY_HEADERS, ("address", "deal_date", "price", "parcel"))],
        "neighborhood",
    )
    per_tag = keys.groupBy("address", "deal_date", "price", "parcel", "neighborhood").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_tag.groupBy("address", "deal_date", "price", "parcel")
        .agg(F.count(F.lit(1)).alias("n_neighborhoods"), F.sum("_n").alias("rows"))
        .filter(F.col("n_neighborhoods") >= 2)
    )
