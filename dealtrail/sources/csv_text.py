"""CSV files stored as text bodies, split into records and fields on the JVM.

A body is one string (the whole file), so splitting is an array expression on that row: records
are matched by an RFC 4180 pattern (quoted fields may hold commas, doubled quotes and line
breaks; lines end in LF or CRLF), then fields within each record. All quantifiers are possessive,
so the matcher never backtracks and its recursion depth stays at the number of fields per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED}|[^,\r\n]*+)"
# One record (group 1) and its line ending, or the end of the text.
RECORD_PATTERN = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
# One field (group 1) of a record: it starts at the record start or right after a comma. The
# comma is looked behind rather than consumed, so an empty first field cannot swallow it.
FIELD_PATTERN = rf"(?:^|(?<=,))({_QUOTED}|[^,]*+)"

BOM = "﻿"
CSV_SUFFIX = ".csv"


def unquote(field: Column) -> Column:
    """Field text with surrounding quotes removed and doubled quotes undone."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(record: Column) -> Column:
    """Array of the unquoted fields of one record."""
    return F.transform(F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 1), unquote)


def csv_files(files: DataFrame) -> DataFrame:
    """Files whose path ends in ``.csv`` (case-sensitive), with ``folder`` and ``file_name``."""
    return files.filter(F.col("file_path").endswith(CSV_SUFFIX)).select(
        "file_path",
        F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract("file_path", r"([^/]*)$", 1).alias("file_name"),
        "body",
    )


def _with_records(files: DataFrame) -> DataFrame:
    text = F.regexp_replace("body", f"^{BOM}", "")
    records = F.filter(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1), lambda r: r != "")
    return csv_files(files).select("file_path", "folder", "file_name", records.alias("_records"))


def csv_headers(files: DataFrame) -> DataFrame:
    """Header (first record) of each CSV file with one, as an array of names, BOM removed."""
    return (
        _with_records(files)
        .filter(F.size("_records") >= 1)
        .select("file_path", "folder", "file_name", split_fields(F.col("_records")[0]).alias("header"))
    )


def unique_names(header: Column) -> Column:
    """Header names made unique: a repeated name gets ``.`` and its position appended."""
    return F.transform(
        header,
        lambda h, i: F.when(F.array_position(header, h) == i + 1, h).otherwise(
            F.concat(h, F.lit("."), i.cast("string"))
        ),
    )


def csv_rows(files: DataFrame) -> DataFrame:
    """One row per data record: ``file_path``, ``folder``, ``file_name``, ``line_no`` from 1 and
    ``fields``, a map from header name to text; a field missing from a short record is ``""``.
    Header-only files give no rows (their headers come from :func:`csv_headers`).

    The header travels with its file's records, so no join or shuffle is needed.
    """
    with_header = _with_records(files).filter(F.size("_records") >= 1).select(
        "file_path", "folder", "file_name", split_fields(F.col("_records")[0]).alias("header"),
        F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0))).alias("_data"),
    )
    exploded = with_header.select(
        "file_path", "folder", "file_name", "header", F.posexplode("_data").alias("_pos", "_record")
    ).withColumn("values", split_fields(F.col("_record")))
    values = F.transform(F.col("header"), lambda h, i: F.coalesce(F.get(F.col("values"), i), F.lit("")))
    return exploded.select(
        "file_path", "folder", "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.map_from_arrays(unique_names(F.col("header")), values).alias("fields"),
    )
