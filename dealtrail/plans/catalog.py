"""Views that bring together the stored deals, all captures, saved snapshots and exported files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.functions.fingerprint import record_hash
from dealtrail.operators.dedup import first_per_key
from dealtrail.operators.snapshots import field
from dealtrail.plans.captured import captured_deals
from dealtrail.plans.collection import COLLECTION_ORDER
from dealtrail.plans.exports import combine_exports
from dealtrail.plans.resume import RESUME_ORDER, new_deals, restore, resumed_deals
from dealtrail.schema import ARRIVAL_ORDER, DETAIL_FIELDS, HEBREW_HEADERS, KEY_FIELDS, NEIGHBORHOOD_HEADER, RECORD_FIELDS
from dealtrail.session import fresh_output
from dealtrail.sinks.csv_export import WRITE_OPTIONS, CsvFolder, with_bom
from dealtrail.sources.tables import read_table

DETAILS = [name for name, _ in DETAIL_FIELDS]


def backfill_details(store: DataFrame, captured: DataFrame) -> DataFrame:
    """Stored deals without any detail field, completed from a captured listing of the same sale.

    The first listing in collection order whose panel opened gives all three fields. History copies
    do not serve, since their price per m² belongs to another sale. ``filled`` marks completed rows.
    """
    opened = F.coalesce(*DETAILS).isNotNull()
    listings = captured.filter((F.col("deal_idx") == 0) & opened)
    source = first_per_key(listings, ["neighborhood", "record_hash"], COLLECTION_ORDER).select(
        "neighborhood", F.col("record_hash").alias("_hash"), *[F.col(c).alias(f"_{c}") for c in DETAILS], F.lit(True).alias("_found"))
    # Only rows that lack details look for a listing.
    wanted = F.when(~opened, record_hash(*KEY_FIELDS))
    filled = F.coalesce("_found", F.lit(False))
    return store.withColumn("_hash", wanted).join(source, ["neighborhood", "_hash"], "left").select(
        "neighborhood", *ARRIVAL_ORDER, *[F.when(filled, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in DETAILS], filled.alias("filled"))


def backfill_details_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored deals whose panel once failed to open, completed from other captures."""
    return backfill_details(read_table(spark, folder, "deal_store"), captured_deals(spark, folder))


def deal_catalog(store: DataFrame, captured: DataFrame, snapshots: DataFrame, exports: DataFrame) -> DataFrame:
    """Every distinct deal of four tables (neighborhood and the record fields) and which hold it.

    A missing key value counts as ``""``. The other fields take a non-empty value of any source.
    """
    sources = {"in_store": store, "in_captures": captured, "in_snapshots": snapshots, "in_exports": exports}
    others = [f for f in RECORD_FIELDS if f not in KEY_FIELDS]
    rows = reduce(DataFrame.unionByName, [
        df.select("neighborhood", *[F.coalesce(F.col(k), F.lit("")).alias(k) for k in KEY_FIELDS], *others,
                  *[F.lit(name == mine).alias(name) for name in sources])
        for mine, df in sources.items()])
    found = rows.groupBy("neighborhood", *KEY_FIELDS).agg(
        *[F.max(F.when(F.col(c) != "", F.col(c))).alias(c) for c in others], *[F.bool_or(name).alias(name) for name in sources])
    return found.select("neighborhood", *RECORD_FIELDS, *sources)


def deal_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct deal known from the store, captures, newest snapshots and exported files."""
    records = restore(read_table(spark, folder, "snapshot_files")).records
    exported = combine_exports(read_table(spark, folder, "export_files"))
    return deal_catalog(
        read_table(spark, folder, "deal_store"), captured_deals(spark, folder),
        records.select("neighborhood", *[field("record", f).alias(f) for f in RECORD_FIELDS]),
        exported.select("neighborhood", *[F.col("fields")[HEBREW_HEADERS[f]].alias(f) for f in RECORD_FIELDS]))


CITY_COLUMNS = ["city", "neighborhood", "source", *RECORD_FIELDS]


def city_dataset(snapshot_files: DataFrame, areas: DataFrame, captured: DataFrame, out_dir: str) -> DataFrame:
    """A whole run for the listed neighborhoods: restore, collect, export and combine per city.

    Writes under ``out_dir``: the deals (``deals``), one CSV dataset per neighborhood
    (``neighborhoods-*``), one per city with a neighborhood column (``cities``), and the rows per
    neighborhood file with each city's totals (``report``). Returns the deals.
    """
    spark = areas.sparkSession
    listed = areas.filter("in_work_list").select(F.col("area_name").alias("neighborhood"), "city").dropDuplicates(["neighborhood"])
    state = restore(snapshot_files)
    fresh = new_deals(state, captured.join(listed, "neighborhood", "left_semi"))
    resumed_deals(state, fresh).join(listed, "neighborhood").write.parquet(f"{out_dir}/deals")
    deals = spark.read.parquet(f"{out_dir}/deals")
    exported = CsvFolder(spark, out_dir, "neighborhoods")
    exported.write_neighborhoods(deals, RESUME_ORDER)
    headers = [NEIGHBORHOOD_HEADER, *[HEBREW_HEADERS[f] for f in RECORD_FIELDS]]
    combined = deals.select(F.col("city").alias("city"), *RESUME_ORDER, *[
        F.col(c).alias(h) for c, h in zip(["neighborhood", *RECORD_FIELDS], with_bom(headers), strict=True)])
    order = ["city", f"`{with_bom(headers)[0]}`", *RESUME_ORDER]
    combined.repartitionByRange(*order).sortWithinPartitions(*order).drop(*RESUME_ORDER).write.partitionBy("city").options(**WRITE_OPTIONS).csv(f"{out_dir}/cities")
    files = exported.neighborhoods().groupBy("neighborhood").agg(F.count(F.lit(1)).alias("rows")).join(listed, "neighborhood")
    totals = files.groupBy("city").agg(F.sum("rows").alias("total_in")).join(
        deals.groupBy("city").agg(F.count(F.lit(1)).alias("total_out")), "city")
    files.join(totals, "city").write.parquet(f"{out_dir}/report")
    return deals.select(*CITY_COLUMNS)


def city_dataset_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deals of all listed neighborhoods by city, from saved state and every stored run."""
    return city_dataset(read_table(spark, folder, "snapshot_files"), read_table(spark, folder, "areas"),
                        captured_deals(spark, folder, listed=True), fresh_output(spark, "city-dataset"))
