"""One row per real sale, from everything stored and captured.

The same sale is recorded many times: as a listing, as a history copy that carries another sale's details,
in overlapping neighborhoods, with spellings of the address and sometimes with several prices. A property's
parcel number and the day tell a sale; the most trustworthy record gives its fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.functions.cells import strip_text
from dealtrail.functions.typed import typed_fields
from dealtrail.plans.captured import captured_deals
from dealtrail.plans.collection import COLLECTION_ORDER
from dealtrail.schema import ARRIVAL_ORDER, RECORD_FIELDS
from dealtrail.session import fresh_output, stored
from dealtrail.sources.tables import read_table

SALE_FIELDS = ["neighborhood", "address", "property_type", "area", "rooms", "floor_num", "build_year", "price_ils"]


def sale_records(store: DataFrame, captured: DataFrame) -> DataFrame:
    """Typed records of both tables with ``reason``: why a record cannot tell its sale, or NULL."""
    columns = ["neighborhood", *RECORD_FIELDS, *ARRIVAL_ORDER]
    rows = store.select(*columns, F.lit(0).alias("captured")).unionByName(
        captured.select(*columns, "started_at", F.lit(1).alias("captured")), allowMissingColumns=True)
    keep = ["neighborhood", "address", "property_type", strip_text("parcel").alias("parcel"), "captured", *COLLECTION_ORDER]
    parts = F.split("parcel", "-", -1)
    whole = (F.size(parts) == 3) & F.forall(parts, lambda p: p != "")
    reason = (F.when(F.col("sale_date").isNull(), "no_date").when(F.col("price_ils").isNull(), "no_price")
              .when(~F.coalesce(whole, F.lit(False)), "no_parcel"))
    return rows.select(*typed_fields(keep)).withColumn("reason", reason)


def sales(records: DataFrame) -> DataFrame:
    """One row per (parcel, sale_date) of the usable records.

    Its fields are those of one record: listings go before history copies, then stored records before
    captured ones, then the earliest. ``prices`` and ``neighborhoods`` count the distinct ones recorded.
    """
    trust = F.struct((F.col("deal_idx") > 0).alias("copy"), "captured", *COLLECTION_ORDER)
    found = records.filter("reason is null").groupBy("parcel", "sale_date").agg(
        F.min_by(F.struct(*SALE_FIELDS), trust).alias("best"),
        F.size(F.collect_set("price_ils")).cast("bigint").alias("prices"), F.size(F.collect_set("neighborhood")).cast("bigint").alias("neighborhoods"))
    ppsqm = F.when(F.col("best.area") > 0, F.col("best.price_ils") / F.col("best.area"))
    return found.select("parcel", "sale_date", "best.*", ppsqm.alias("ppsqm"), "prices", "neighborhoods")


def sales_dataset_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale known from the stored deals and all captures; unusable records are written apart."""
    records = stored(sale_records(read_table(spark, folder, "deal_store"), captured_deals(spark, folder)), "sale-records")
    records.filter("reason is not null").write.parquet(fresh_output(spark, "records-without-sale"))
    return sales(records)
