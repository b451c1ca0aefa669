"""Real folders of files, read whatever the files are called.

Spark's own file sources skip names that start with ``_`` or ``.``, and exports may have such names. So
files are listed, opened and read in tasks through pyarrow's file systems. A CSV file is read as a stream,
so a task holds a few thousand of its records at a time, however long the file is.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.session import stored
from dealtrail.sources.csv_text import CSV_SUFFIX, unique_names

RECORDS_AT_ONCE = 2_000


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path``, a plain path or a URI, and the path within it."""
    return fs.FileSystem.from_uri(path.rstrip("/"))


def _spread(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def list_files(spark: SparkSession, path: str, suffix: str = "") -> DataFrame:
    """Every file below ``path`` whose name ends in ``suffix`` (case-sensitive): ``file_path`` (from ``path`` on) and
    ``modified_at``. Subfolders are listed by separate tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(path)
        for batch in batches:
            for top in batch.column(0).to_pylist():
                found = system.get_file_info([f"{root}/{top}"])
                if found[0].type == fs.FileType.Directory:
                    found = system.get_file_info(fs.FileSelector(f"{root}/{top}", recursive=True))
                kept = [x for x in found if x.type == fs.FileType.File and x.path.endswith(suffix)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.path[len(root) + 1 :] for x in kept], pa.string()),
                     pa.array([x.mtime_ns // 1000 if x.mtime_ns else None for x in kept], pa.int64())], names=["file_path", "_at"])

    system, root = file_system(path)
    tops = [(x.base_name,) for x in system.get_file_info(fs.FileSelector(root))]
    names = spark.createDataFrame(tops, "top string").repartition(_spread(spark))
    return names.mapInArrow(listed, "file_path string, _at bigint").select("file_path", F.timestamp_micros("_at").alias("modified_at"))


def text_files(spark: SparkSession, path: str, suffix: str = "") -> DataFrame:
    """Whole UTF-8 files below ``path``: ``file_name`` (from ``path`` on), ``body`` and ``modified_at``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(path)
        for batch in batches:
            for k, name in enumerate(batch.column(0).to_pylist()):
                with system.open_input_stream(f"{root}/{name}") as f:
                    body = f.read().decode("utf-8", "replace")
                yield pa.RecordBatch.from_arrays([batch.column(0)[k : k + 1], pa.array([body], pa.string()), batch.column(1)[k : k + 1]],
                                                 names=["file_name", "body", "_at"])

    files = list_files(spark, path, suffix).select("file_path", F.unix_micros("modified_at")).repartition(_spread(spark))
    return files.mapInArrow(read, "file_name string, body string, _at bigint").select(
        "file_name", "body", F.timestamp_micros("_at").alias("modified_at"))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ``.csv`` files below ``path``: ``file_path``, ``line_no``, ``header`` and ``record``, both arrays.

    Line 0 is the header itself, so files without data have a row too. Quoted fields may hold commas, quotes
    and line breaks; a byte-order mark and empty lines are dropped; bytes that are not UTF-8 become U+FFFD.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        system, root = file_system(path)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with system.open_input_stream(f"{root}/{name}") as f, io.TextIOWrapper(f, "utf-8-sig", "replace", newline="") as text:
                    records, header, line = filter(None, csv.reader(text)), None, 0
                    while part := [*islice(records, RECORDS_AT_ONCE)]:
                        header = header or part[0]
                        n = len(part)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * n), pa.array(range(line, line + n), pa.int32()), pa.array([header] * n, pa.list_(pa.string())),
                             pa.array(part, pa.list_(pa.string()))], names=["file_path", "line_no", "header", "record"])
                        line += n

    files = list_files(spark, path, CSV_SUFFIX).select("file_path").repartition(_spread(spark))
    return files.mapInArrow(read, "file_path string, line_no int, header array<string>, record array<string>")


def csv_folder(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Data rows and column names of all ``.csv`` files below ``path``; each file is read once.

    Rows: ``folder``, ``file_name``, ``line_no`` from 1 and ``fields``, a map from header name to text, with ``""`` for
    what a short record lacks. Names: ``column_name``, each once, also from files without data.
    """
    records = stored(csv_records(spark, path), "csv-records")
    values = F.transform("header", lambda h, i: F.coalesce(F.get("record", i), F.lit("")))
    rows = records.filter("line_no > 0").select(
        F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1).alias("folder"), F.regexp_extract("file_path", r"([^/]*)$", 1).alias("file_name"),
        "line_no", F.map_from_arrays(unique_names(F.col("header")), values).alias("fields"))
    names = records.filter("line_no = 0").select(F.explode(unique_names(F.col("header"))).alias("column_name")).distinct()
    return rows, names
