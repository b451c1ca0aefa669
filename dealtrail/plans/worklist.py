"""The work list: where each listed neighborhood's deals are found."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.sources.tables import read_table

# Deals address of a neighborhood by id.
DEALS_URL_TEMPLATE = "https://registry.example/?view=neighborhood&id=%s&page=deals"


def source_locator(areas: DataFrame, template: str = DEALS_URL_TEMPLATE) -> DataFrame:
    """For each listed neighborhood: its deals address by id, and its search text (city, space, name)."""
    return areas.filter("in_work_list").select(
        "area_id", "area_name",
        F.format_string(template, F.col("area_id")).alias("url"),
        F.concat_ws(" ", "city", "area_name").alias("search_text"),
    )


def source_locator_job(spark: SparkSession, folder: str) -> DataFrame:
    """Work list of the listed neighborhoods with deals address and search text."""
    return source_locator(read_table(spark, folder, "areas"))


# DuckDB SQL of the work list.
SOURCE_LOCATOR_SQL = """
SELECT area_id, area_name, 'https://registry.example/?view=neighborhood&id=' || area_id || '&page=deals' AS url,
       city || ' ' || area_name AS search_text
FROM areas WHERE in_work_list"""
