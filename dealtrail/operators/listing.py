"""Listing rows of the result table: header removal, validity, field naming and detail panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.cells import cell_at
from dealtrail.schema import DETAIL_FIELDS, HISTORY_OFFSET, LISTING_FIELDS, ROW_KEY


def skip_header_row(rows: DataFrame) -> DataFrame:
    """Drop row 0 of every page, by position; everything else is kept unchanged."""
    return rows.filter(F.col("row_idx") >= 1)


def usable_rows(rows: DataFrame) -> DataFrame:
    """Data rows that were read without error and hold cells."""
    return skip_header_row(rows).filter(F.col("error").isNull() & F.col("cells").isNotNull())


def require_expandable(rows: DataFrame) -> DataFrame:
    """Usable rows that carry an expand arrow; a row without one is lost with its base record."""
    return usable_rows(rows).filter(F.col("has_arrow"))


def distinct_rows(rows: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    """One copy per row key; copies of a row stored twice are identical."""
    return rows.dropDuplicates(key)


def quarantine_rows(rows: DataFrame) -> DataFrame:
    """Tag each distinct data row with the reason it is rejected, or NULL when it is good.

    ``error`` when the read failed, ``no_arrow`` when it cannot be expanded, ``short`` when it has
    fewer than nine cells (short rows are still processed, with ``""`` for missing cells).
    """
    reason = (
        F.when(F.col("error").isNotNull() | F.col("cells").isNull(), F.lit("error"))
        .when(~F.col("has_arrow"), F.lit("no_arrow"))
        .when(F.size("cells") < 9, F.lit("short"))
    )
    return (
        distinct_rows(skip_header_row(rows))
        .select(*ROW_KEY, "neighborhood", reason.alias("reason"))
    )


def split_rejects(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complementary halves of :func:`quarantine_rows` output: (good-or-short, rejects)."""
    bad = F.col("reason").isin("error", "no_arrow")
    return tagged.filter(~bad | F.col("reason").isNull()), tagged.filter(bad)


def project_listing(rows: DataFrame, keep: list[str] = ROW_KEY) -> DataFrame:
    """Name the eight listing fields from cell positions 1 to 8, stripped, ``""`` when absent."""
    return rows.select(*keep, *[cell_at("cells", i).alias(name) for name, i in LISTING_FIELDS])


def distinct_panels(panels: DataFrame) -> DataFrame:
    """One detail panel per row key; repeated panel rows are identical copies."""
    return panels.dropDuplicates(ROW_KEY)


def project_details(panels: DataFrame) -> DataFrame:
    """Name the three detail fields of an opened panel; NULL unless the panel status is ``ok``.

    ``history_pairs`` counts the (date, price) pairs from position 8 on, a lone date counting as one.
    """
    ok = F.col("detail_status") == "ok"
    pairs = F.greatest(F.ceil((F.size("detail_cells") - HISTORY_OFFSET) / 2), F.lit(0))
    return distinct_panels(panels).select(
        *ROW_KEY,
        "detail_status",
        *[F.when(ok, cell_at("detail_cells", i)).alias(name) for name, i in DETAIL_FIELDS],
        F.when(ok, pairs).otherwise(0).cast("int").alias("history_pairs"),
    )


def attach_details(rows: DataFrame, panels: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    """Pair each listing row with the panel opened for it, at most one, by row key.

    A row without a panel gets status ``missing``; ``detail_cells`` stays NULL unless ``ok``.
    """
    p = distinct_panels(panels).select(
        *key,
        F.col("detail_status").alias("_status"),
        F.when(F.col("detail_status") == "ok", F.col("detail_cells")).alias("_cells"),
    )
    return (
        rows.join(p, key, "left")
        .withColumn("detail_status", F.coalesce(F.col("_status"), F.lit("missing")))
        .withColumn("detail_cells", F.col("_cells"))
        .drop("_status", "_cells")
    )


def with_detail_fields(df: DataFrame) -> DataFrame:
    """Add the three named detail fields from ``detail_cells`` of an ``ok`` panel, else NULL."""
    ok = F.col("detail_status") == "ok"
    return df.select(
        "*", *[F.when(ok, cell_at("detail_cells", i)).alias(name) for name, i in DETAIL_FIELDS]
    )
