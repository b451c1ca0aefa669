"""Market views over unique deals and capture runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.functions.cells import strip_text
from dealtrail.plans.store import lower_median, priced_unique_deals, property_sales
from dealtrail.sources.tables import read_table


def sale_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per neighborhood: how many properties sold once, twice, and so on (distinct dated sales)."""
    per_property = property_sales(spark, folder).groupBy("neighborhood", "address", "parcel").agg(
        F.count(F.lit(1)).cast("int").alias("sales")
    )
    return per_property.groupBy("neighborhood", "sales").agg(F.count(F.lit(1)).alias("properties"))


def ppsqm_by_type_year(store: DataFrame) -> DataFrame:
    """Per neighborhood, property type and sale year: unique deals with an area and their lower
    median price per m²."""
    d = priced_unique_deals(store).filter(F.col("area") > 0).select(
        "neighborhood", strip_text("property_type").alias("property_type"), F.col("year").cast("int").alias("year"),
        (F.col("price_ils") / F.col("area")).alias("ppsqm"),
    )
    keys = ["neighborhood", "property_type", "year"]
    counts = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("deals"))
    return counts.join(lower_median(d, keys, "ppsqm", "median_ppsqm"), keys)


def ppsqm_by_type_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per m² by neighborhood, property type and year over unique stored deals."""
    return ppsqm_by_type_year(read_table(spark, folder, "deal_store"))


def capture_freshness(areas: DataFrame, capture_runs: DataFrame) -> DataFrame:
    """Per listed neighborhood: runs, runs whose first load worked, and first, last and last good start."""
    listed = areas.filter("in_work_list").select(F.col("area_name").alias("neighborhood"))
    r = capture_runs.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("first_load_ok").alias("ok_runs"),
        F.min("started_at").alias("first_started"),
        F.max("started_at").alias("last_started"),
        F.max(F.when(F.col("first_load_ok"), F.col("started_at"))).alias("last_ok_started"),
    )
    return listed.join(r, "neighborhood", "left").select(
        "neighborhood", F.coalesce("runs", F.lit(0)).alias("runs"), F.coalesce("ok_runs", F.lit(0)).alias("ok_runs"),
        "first_started", "last_started", "last_ok_started",
    )


def capture_freshness_job(spark: SparkSession, folder: str) -> DataFrame:
    """How recently and how successfully each listed neighborhood was captured."""
    return capture_freshness(read_table(spark, folder, "areas"), read_table(spark, folder, "capture_runs"))
