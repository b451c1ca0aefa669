"""Sales that stand on stored pages but that no collection took."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.functions.fingerprint import record_hash
from dealtrail.operators.dedup import anti_join_seen, store_seen_set
from dealtrail.operators.listing import distinct_rows, project_listing, usable_rows
from dealtrail.operators.pages import page_prefix
from dealtrail.plans.collection import cells_candidates, select_runs
from dealtrail.plans.html import collection_from_parsed, parsed_pages
from dealtrail.plans.walk import pages_with_tables
from dealtrail.schema import KEY_FIELDS, ROW_KEY
from dealtrail.session import stored
from dealtrail.sources.tables import read_table


def lost_deals(store: DataFrame, runs: DataFrame, pages: DataFrame, rows: DataFrame, panels: DataFrame) -> DataFrame:
    """Deals seen on stored pages that neither ``store`` nor any run's collection holds.

    Per (neighborhood, record_hash): how often it was sighted, on pages that the walk over its run did not
    reach (``unreached``) or as a row without an expand arrow (``no_arrow``). Pages and rows stored twice count
    once. Each HTML page is parsed once, for the sightings and the collection.
    """
    reached = stored(page_prefix(pages_with_tables(runs, pages, rows)).select("run_id", "page_num"), "reached-pages")
    html_runs = select_runs(runs, storage="html")
    parsed = stored(parsed_pages(pages.join(html_runs.select("run_id"), "run_id", "left_semi")), "parsed-pages")
    from_html = collection_from_parsed(parsed.join(reached, ["run_id", "page_num"], "left_semi"), html_runs)["candidates"]
    from_cells = cells_candidates(select_runs(runs, storage="cells"), pages, rows, panels, kept=reached)
    hashes = lambda deals: deals.select("neighborhood", "record_hash")
    known = store_seen_set(store).unionByName(hashes(from_cells)).unionByName(hashes(from_html)).distinct()

    part = [*ROW_KEY, "cells", "has_arrow"]
    cell_rows = rows.join(runs.filter("storage = 'cells'").select("run_id"), "run_id", "left_semi")
    seen = distinct_rows(usable_rows(cell_rows)).select(*part).unionByName(parsed.filter("status = 'row' and row_idx >= 1").select(*part))
    seen = project_listing(seen.filter(F.size("cells") > 0), keep=[*ROW_KEY, "has_arrow"]).join(runs.select("run_id", "neighborhood"), "run_id")
    seen = anti_join_seen(seen.withColumn("record_hash", record_hash(*KEY_FIELDS)), known)
    sighted = seen.join(reached.withColumn("_reached", F.lit(True)), ["run_id", "page_num"], "left")
    return sighted.groupBy("neighborhood", "record_hash").agg(
        F.count(F.lit(1)).alias("sightings"), F.count_if(F.col("_reached").isNull()).alias("unreached"),
        F.count_if(F.col("_reached") & ~F.col("has_arrow")).alias("no_arrow"))


def lost_deals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales on stored pages that are worth capturing again, since nothing holds them."""
    return lost_deals(*(read_table(spark, folder, n) for n in ("deal_store", "capture_runs", "page_captures", "row_captures", "panel_captures")))
