"""CSV exports with Hebrew headers and a byte-order mark.

Each part file starts with the BOM and the header (the BOM is carried as the first character of
the first column name). Values are quoted where needed with doubled quotes, white space is kept,
and NULL and ``""`` are both written as an empty field.

A :class:`CsvFolder` keeps one current copy of what it holds: writing a neighborhood or a dataset again
replaces its files, and all others keep theirs. It only replaces files that it wrote itself, so it always
starts with a new folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dealtrail.schema import ARRIVAL_ORDER, HEBREW_HEADERS, RECORD_FIELDS
from dealtrail.session import shared_dir

BOM = "﻿"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def with_bom(columns: list[str]) -> list[str]:
    """Column names with the BOM prefixed to the first, so every part file starts with it."""
    return [BOM + columns[0], *columns[1:]] if columns else columns


class CsvFolder:
    """A new folder of CSV files under ``parent`` (the session's shared folder if not given)."""

    def __init__(self, spark: SparkSession, parent: str | None = None, name: str = "csv"):
        self.spark = spark
        self.path = f"{(parent or shared_dir(spark)).rstrip('/')}/{name}-{uuid.uuid4().hex}"

    def write_neighborhoods(self, deals: DataFrame, order: list[str] = ARRIVAL_ORDER, fields: list[str] = RECORD_FIELDS) -> None:
        """Write the CSV of each neighborhood in ``deals``, in place of the one before.

        Rows are range-partitioned over (neighborhood, order). A neighborhood is one file unless it is so
        large that Spark gives it to several tasks; its files, read in name order, are then in ``order``.
        """
        headers = [HEBREW_HEADERS[f] for f in fields]
        out = deals.select(
            "neighborhood", *order, *[F.col(f).cast("string").alias(h) for f, h in zip(fields, with_bom(headers), strict=True)])
        out = out.repartitionByRange("neighborhood", *order).sortWithinPartitions("neighborhood", *order).drop(*order)
        # Replaces the folders of the neighborhoods that are written, and no others.
        (out.write.partitionBy("neighborhood").mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .options(**WRITE_OPTIONS).csv(self.path))

    def neighborhoods(self, fields: list[str] = RECORD_FIELDS) -> DataFrame:
        return read_by_neighborhood(self.spark, self.path, fields)

    def write_dataset(self, df: DataFrame, name: str, columns: list[str]) -> int:
        """Write ``columns`` of ``df`` as the dataset ``name``, in place of the one before; return the rows written."""
        rows = Observation()
        out = df.select(*[F.col(f"`{c}`").cast("string").alias(h) for c, h in zip(columns, with_bom(columns), strict=True)])
        out.observe(rows, F.count(F.lit(1)).alias("n")).write.mode("overwrite").options(**WRITE_OPTIONS).csv(f"{self.path}/{name}")
        return rows.get["n"]


def read_by_neighborhood(spark: SparkSession, path: str, fields: list[str] = RECORD_FIELDS) -> DataFrame:
    """Every neighborhood's exported deals, columns checked against the Hebrew headers by name."""
    schema = StructType([StructField(HEBREW_HEADERS[f], StringType()) for f in fields] + [StructField("neighborhood", StringType())])
    df = spark.read.options(**READ_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)
    return df.select("neighborhood", *[F.col(HEBREW_HEADERS[f]).alias(f) for f in fields])


def read_csv_dataset(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A dataset that :meth:`CsvFolder.write_dataset` wrote, header names checked."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.read.options(**READ_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)
