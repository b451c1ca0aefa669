"""Named jobs for the command line: each takes a session and a table folder and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dealtrail.plans import (
    captures, catalog, collection, exports, html, incremental, lost, market, models, properties, publish, resume, sales,
    snapshots, store, walk, worklist,
)
from dealtrail.streaming import dedup

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "collect_by_id": publish.collect_by_id_job,
    "collect_by_search": publish.collect_by_search_job,
    "collect_from_html": publish.collect_from_html_job,
    "collect_deals_by_id": collection.collect_by_id,
    "collect_deals_by_search": collection.collect_by_search,
    "html_table_rows": html.html_table_rows_job,
    "quarantine_rows": publish.quarantine_rows_job,
    "cell_at": captures.cell_at_job,
    "project_listing": captures.project_listing_job,
    "project_details": captures.project_details_job,
    "attach_details": captures.attach_details_job,
    "rows_per_page": captures.rows_per_page_job,
    "missing_panels": captures.missing_panels_job,
    "explode_history_date": captures.explode_history_date_job,
    "explode_history_pair": captures.explode_history_pair_job,
    "fill_from_parent": captures.fill_from_parent_job,
    "near_duplicate_addresses": captures.near_duplicate_addresses_job,
    "approx_distinct_properties": captures.approx_distinct_properties_job,
    "page_scan": walk.page_scan_job,
    "page_prefix": walk.page_prefix_job,
    "run_coverage": walk.run_coverage_job,
    "late_pages": walk.late_pages_job,
    "typed_deals": store.typed_deals_job,
    "fingerprint_check": store.fingerprint_check_job,
    "dedup_by_key": store.dedup_by_key_job,
    "arrival_order": store.arrival_order_job,
    "neighborhood_price_stats": store.neighborhood_price_stats_job,
    "deal_anomalies": store.deal_anomalies_job,
    "top_streets": store.top_streets_job,
    "hash_collisions": store.hash_collisions_job,
    "approx_price_quantiles": store.approx_price_quantiles_job,
    "property_sale_history": store.property_sale_history_job,
    "repeat_sales_pairs": store.repeat_sales_pairs_job,
    "repeat_sales_index": models.repeat_sales_index_job,
    "price_model": models.price_model_job,
    "sale_frequency": market.sale_frequency_job,
    "ppsqm_by_type_year": market.ppsqm_by_type_year_job,
    "capture_freshness": market.capture_freshness_job,
    "lost_deals": lost.lost_deals_job,
    "append_to_store": incremental.append_to_store_job,
    "ingest_audit": incremental.ingest_audit_job,
    "run_summary": incremental.run_summary_job,
    "replay_overlap": incremental.replay_overlap_job,
    "run_diff": incremental.run_diff_job,
    "resume_collection": resume.resume_collection_job,
    "resume_cycle": resume.resume_cycle_job,
    "backfill_details": catalog.backfill_details_job,
    "deal_catalog": catalog.deal_catalog_job,
    "city_dataset": catalog.city_dataset_job,
    "combine_exports": exports.combine_exports_job,
    "building_register": properties.building_register_job,
    "comparable_sales": properties.comparable_sales_job,
    "conflicting_sale_prices": properties.conflicting_sale_prices_job,
    "snapshot_health": snapshots.snapshot_health_job,
    "latest_snapshot": snapshots.latest_snapshot_job,
    "restore_state": snapshots.restore_state_job,
    "snapshot_store_reconcile": snapshots.snapshot_store_reconcile_job,
    "snapshot_build": publish.snapshot_build_job,
    "csv_dir_scan": exports.csv_dir_scan_job,
    "combine_audit": exports.combine_audit_job,
    "infer_types": exports.infer_types_job,
    "cross_neighborhood_duplicates": exports.cross_neighborhood_duplicates_job,
    "write_combined": publish.write_combined_job,
    "sales_dataset": sales.sales_dataset_job,
    "export_by_neighborhood": publish.export_by_neighborhood_job,
    "refresh_exports": publish.refresh_exports_job,
    "export_roundtrip": publish.export_roundtrip_job,
    "source_locator": worklist.source_locator_job,
    "stream_dedup": dedup.stream_dedup_job,
}
