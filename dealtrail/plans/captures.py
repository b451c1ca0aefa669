"""Jobs over the captured rows and panels: field naming, validity, panels and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.functions.cells import cell_at
from dealtrail.operators import listing as L
from dealtrail.operators.history import DATE_RULE, PAIR_RULE, explode_history
from dealtrail.schema import ROW_KEY
from dealtrail.sources.tables import read_table

# Cell positions reported by the cell-text job.
CELL_POSITIONS = range(0, 9)


def cell_at_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stripped text of cells 0 to 8 of every captured row with cells; ``""`` past the end."""
    rows = read_table(spark, folder, "row_captures").filter(F.col("cells").isNotNull())
    positions = F.explode(F.sequence(F.lit(CELL_POSITIONS.start), F.lit(CELL_POSITIONS.stop - 1)))
    return rows.select(*ROW_KEY, "cells", positions.alias("i")).select(
        *ROW_KEY, F.col("i").cast("int").alias("i"), cell_at("cells", F.col("i")).alias("value")
    )


def project_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The eight named listing fields of every data row with cells, duplicates kept."""
    rows = L.skip_header_row(read_table(spark, folder, "row_captures")).filter(F.col("cells").isNotNull())
    return L.project_listing(rows)


def project_details_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three named detail fields and the history pair count of every distinct panel."""
    return L.project_details(read_table(spark, folder, "panel_captures"))


def attach_details_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct data row paired with its panel status and cells (``missing`` when none)."""
    rows = L.distinct_rows(L.skip_header_row(read_table(spark, folder, "row_captures"))).select(*ROW_KEY)
    return L.attach_details(rows, read_table(spark, folder, "panel_captures")).select(
        *ROW_KEY, "detail_status", "detail_cells"
    )


def skip_header_row_job(spark: SparkSession, folder: str) -> DataFrame:
    """All captured rows but the header row of each page, content unchanged."""
    return L.skip_header_row(read_table(spark, folder, "row_captures")).select(*ROW_KEY, "cells", "has_arrow")


def require_expandable_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of usable data rows that carry an expand arrow, duplicates kept."""
    return L.require_expandable(read_table(spark, folder, "row_captures")).select(*ROW_KEY)


def quarantine_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct data row with its reject reason (NULL for a good row)."""
    return L.quarantine_rows(read_table(spark, folder, "row_captures"))


def rows_per_page(rows: DataFrame) -> DataFrame:
    """Distinct rows found on each page, header included."""
    return rows.groupBy("run_id", "page_num").agg(
        F.min("neighborhood").alias("neighborhood"),
        F.count_distinct("row_idx").alias("rows"),
    ).select("neighborhood", "run_id", "page_num", "rows")


def rows_per_page_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows found on each captured page, header included, copies counted once."""
    return rows_per_page(read_table(spark, folder, "row_captures"))


def missing_panels(rows: DataFrame, panels: DataFrame) -> DataFrame:
    """Per neighborhood: expandable listings and how many panels failed, were missing or absent."""
    listings = L.distinct_rows(
        L.skip_header_row(rows).filter(F.col("error").isNull() & F.col("has_arrow"))
    ).select(*ROW_KEY, "neighborhood")
    status = L.distinct_panels(panels).select(*ROW_KEY, "detail_status")
    s = F.col("detail_status")
    return (
        listings.join(status, ROW_KEY, "left")
        .groupBy("neighborhood")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_if(s == "error").alias("error"),
            F.count_if(s == "missing").alias("missing"),
            F.count_if(s.isNull()).alias("absent"),
        )
    )


def missing_panels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Expandable listings whose panel failed, is missing or was never stored, per neighborhood."""
    return missing_panels(read_table(spark, folder, "row_captures"), read_table(spark, folder, "panel_captures"))


def history_of_listings(rows: DataFrame, panels: DataFrame, rule: str, with_sources: bool = False) -> DataFrame:
    """Listing rows with cells, once per key, expanded into themselves and their earlier sales."""
    listings = L.distinct_rows(L.skip_header_row(rows).filter(F.col("cells").isNotNull())).select(
        *ROW_KEY, "neighborhood", "cells"
    )
    named = L.attach_details(listings, panels).select(
        *ROW_KEY, "neighborhood", "detail_status", "detail_cells",
        cell_at("cells", 1).alias("address"), cell_at("cells", 3).alias("deal_date"),
        cell_at("cells", 4).alias("price"), cell_at("cells", 5).alias("parcel"),
    )
    return explode_history(named, rule=rule, with_sources=with_sources)


def _history_job(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    deals = history_of_listings(
        read_table(spark, folder, "row_captures"), read_table(spark, folder, "panel_captures"), rule
    )
    return deals.select(*ROW_KEY, "deal_idx", "deal_date", "price")


def explode_history_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing and its earlier sales, stopping at the first pair with an empty date."""
    return _history_job(spark, folder, DATE_RULE)


def explode_history_pair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing and its earlier sales, stopping only at a pair with date and price empty."""
    return _history_job(spark, folder, PAIR_RULE)


def fill_from_parent_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each history copy, whether its date and price are its own or the listing's."""
    deals = history_of_listings(
        read_table(spark, folder, "row_captures"), read_table(spark, folder, "panel_captures"),
        PAIR_RULE, with_sources=True,
    )
    return deals.filter(F.col("deal_idx") >= 1).select(*ROW_KEY, "deal_idx", "date_from", "price_from")


# Bidi marks removed before comparing addresses.
BIDI_MARKS = "‎‏"


def normalized_address(raw) -> F.Column:
    """Address without bidi marks, white-space runs collapsed to one space, stripped."""
    no_marks = F.regexp_replace(raw, f"[{BIDI_MARKS}]", "")
    collapsed = F.regexp_replace(no_marks, r"(?U)[\s\x1c-\x1f]+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def near_duplicate_addresses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses differing only in white space or bidi marks within a neighborhood."""
    rows = L.skip_header_row(read_table(spark, folder, "row_captures")).filter(F.col("cells").isNotNull())
    raw = rows.select("neighborhood", F.get("cells", 1).alias("raw")).filter(F.col("raw").isNotNull())
    return (
        raw.distinct()
        .withColumn("norm", normalized_address(F.col("raw")))
        .groupBy("neighborhood", "norm")
        .agg(F.count(F.lit(1)).alias("variants"))
        .filter(F.col("variants") >= 2)
    )


def approx_distinct_properties_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct (address, parcel) per neighborhood, from a mergeable HyperLogLog++ sketch."""
    rows = L.skip_header_row(read_table(spark, folder, "row_captures")).filter(F.col("cells").isNotNull())
    prop = F.concat_ws("\u0000", cell_at("cells", 1), cell_at("cells", 5))
    return rows.groupBy("neighborhood").agg(
        F.approx_count_distinct(prop, rsd=0.01).alias("properties"),
        F.count(F.lit(1)).alias("listings"),
    )
