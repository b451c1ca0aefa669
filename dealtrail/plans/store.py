"""Jobs over the stored deal table: fingerprints, dedup, arrival order and price analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealtrail.functions.cells import strip_text
from dealtrail.functions.fingerprint import record_hash
from dealtrail.functions.typed import parse_amount, parse_date, typed_fields
from dealtrail.operators.dedup import dedup_by_hash, dedup_by_key
from dealtrail.operators.history import DATE_RULE, PAIR_RULE
from dealtrail.operators.ordering import ordinal_within
from dealtrail.plans.captures import history_of_listings
from dealtrail.schema import ARRIVAL_ORDER, KEY_FIELDS
from dealtrail.sources.tables import read_table


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deal_store")


def record_hash_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored deal's recomputed fingerprint and whether it matches the stored one."""
    computed = record_hash(*KEY_FIELDS)
    return _store(spark, folder).select(
        *ARRIVAL_ORDER, computed.alias("computed_hash"), (computed == F.col("record_hash")).alias("matches")
    )


def fingerprint_check(store: DataFrame) -> DataFrame:
    """Per neighborhood: rows, NULL hashes, wrong hashes and rows repeating an earlier key.

    Aggregates per (neighborhood, key) first, so repeats collapse before the second shuffle.
    """
    wrong = F.col("record_hash").isNotNull() & (F.col("record_hash") != record_hash(*KEY_FIELDS))
    per_key = store.groupBy("neighborhood", *KEY_FIELDS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("record_hash").isNull()).alias("null_hash"),
        F.count_if(wrong).alias("wrong_hash"),
    )
    return per_key.groupBy("neighborhood").agg(
        F.sum("n").alias("rows"),
        F.sum("null_hash").alias("null_hash"),
        F.sum("wrong_hash").alias("wrong_hash"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_keys"),
    )


def fingerprint_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored deals lacking a hash, carrying a wrong one, or repeating a key, per neighborhood."""
    return fingerprint_check(_store(spark, folder))


def dedup_by_hash_job(spark: SparkSession, folder: str) -> DataFrame:
    """First stored deal per (neighborhood, record_hash) in arrival order."""
    rows = _store(spark, folder).filter(F.col("record_hash").isNotNull())
    return dedup_by_hash(rows).select(
        "neighborhood", "record_hash", "address", "deal_date", "price", "price_per_sqm", *ARRIVAL_ORDER
    )


def unique_deals(store: DataFrame) -> DataFrame:
    """First stored deal per (neighborhood, address, deal_date, price, parcel) in arrival order."""
    return dedup_by_key(store)


def dedup_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """First stored deal per key within each neighborhood; NULL equals NULL."""
    return unique_deals(_store(spark, folder)).select(
        "neighborhood", *KEY_FIELDS, "record_hash", *ARRIVAL_ORDER
    )


def arrival_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored deal's 1-based ordinal in arrival order within its neighborhood."""
    rows = _store(spark, folder).select("neighborhood", *ARRIVAL_ORDER)
    return ordinal_within(rows, ["neighborhood"], ARRIVAL_ORDER)


def typed_deals(store: DataFrame, keep: list[str | Column] = ARRIVAL_ORDER) -> DataFrame:
    """Dates, prices and numbers parsed; unparsable values NULL."""
    return store.select(*typed_fields(keep))


def typed_deals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed view of every stored deal."""
    return typed_deals(_store(spark, folder))


def price_per_sqm_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stated price per m² against price / area, per neighborhood and listing-or-history."""
    t = typed_deals(_store(spark, folder), ["neighborhood", "deal_idx"]).filter(
        F.col("price_ils").isNotNull() & F.col("price_per_sqm_ils").isNotNull() & (F.col("area") > 0)
    )
    ratio = F.try_divide(F.col("price_per_sqm_ils"), F.col("price_ils") / F.col("area"))
    return (
        t.withColumn("is_history", F.col("deal_idx") > 0)
        .groupBy("neighborhood", "is_history")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.abs(ratio - 1) > 0.05).alias("off_rows"))
    )


def priced_unique_deals(store: DataFrame) -> DataFrame:
    """Unique deals (by key) with a valid sale date and price, typed, with ``year``."""
    keep = ["neighborhood", "address", "parcel", "property_type", "building_floors", *ARRIVAL_ORDER]
    t = typed_deals(unique_deals(store), keep)
    return t.filter(F.col("sale_date").isNotNull() & F.col("price_ils").isNotNull()).withColumn(
        "year", F.year("sale_date")
    )


def lower_median(df: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """Exact lower middle value of ``value`` per group.

    Values are first counted per (group, value), so the window runs over distinct values only and
    the count map-side combines; a hot group does not have to fit one task's memory as raw rows.
    """
    hist = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy(value)
    cum = hist.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*group))
    )
    return (
        cum.filter(F.col("_cum") >= F.floor((F.col("_n") + 1) / 2))
        .groupBy(*group)
        .agg(F.min(value).alias(name))
    )


def neighborhood_price_stats(store: DataFrame) -> DataFrame:
    """Per neighborhood and sale year: deals, lower median and mean price, mean price per m²."""
    d = priced_unique_deals(store)
    ppsqm = F.when(F.col("area") > 0, F.col("price_ils") / F.col("area"))
    stats = d.groupBy("neighborhood", "year").agg(
        F.count(F.lit(1)).alias("deals"),
        F.avg("price_ils").alias("mean_price"),
        F.avg(ppsqm).alias("mean_ppsqm"),
    )
    med = lower_median(d, ["neighborhood", "year"], "price_ils", "median_price")
    return stats.join(med, ["neighborhood", "year"]).select(
        "neighborhood", F.col("year").cast("int").alias("year"), "deals", "median_price", "mean_price", "mean_ppsqm"
    )


def neighborhood_price_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly deal count, median and mean price, and mean price per m² per neighborhood."""
    return neighborhood_price_stats(_store(spark, folder))


def deal_anomalies(store: DataFrame, min_deals: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Deals whose price per m² is more than ``z_limit`` standard deviations from the yearly mean."""
    d = priced_unique_deals(store).filter(F.col("area") > 0).withColumn(
        "ppsqm", F.col("price_ils") / F.col("area")
    )
    g = d.groupBy("neighborhood", "year").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("ppsqm").alias("_m"), F.stddev_pop("ppsqm").alias("_s")
    ).filter((F.col("_n") >= min_deals) & (F.col("_s") > 0))
    z = (F.col("ppsqm") - F.col("_m")) / F.col("_s")
    return (
        d.join(g, ["neighborhood", "year"])
        .filter(F.abs(F.col("ppsqm") - F.col("_m")) > z_limit * F.col("_s"))
        .select("neighborhood", "address", "parcel", "sale_date", "price_ils", z.alias("z"))
    )


def deal_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deals far from their neighborhood's typical price per m² that year."""
    return deal_anomalies(_store(spark, folder))


def property_type_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unique deals per neighborhood and property type, with each type's share."""
    d = unique_deals(_store(spark, folder)).withColumn("property_type", strip_text("property_type"))
    counts = d.groupBy("neighborhood", "property_type").agg(F.count(F.lit(1)).alias("deals"))
    total = F.sum("deals").over(Window.partitionBy("neighborhood"))
    return counts.withColumn("share", F.col("deals") / total)


def street_of(address) -> F.Column:
    """Street of an address: stripped, anything after a comma and a trailing house number removed."""
    s = strip_text(address)
    s = strip_text(F.regexp_replace(s, r"(?s),.*$", ""))
    return strip_text(F.regexp_replace(s, r"[0-9]+$", ""))


def top_streets(store: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` streets with most unique deals per neighborhood; ties by street code point.

    The per-street counts are small, and ``row_number() <= top`` plans a partial group limit.
    """
    d = unique_deals(store).withColumn("street", street_of(F.col("address"))).filter(F.col("street") != "")
    counts = d.groupBy("neighborhood", "street").agg(F.count(F.lit(1)).alias("deals"))
    w = Window.partitionBy("neighborhood").orderBy(F.col("deals").desc(), F.col("street").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("neighborhood", F.col("rank").cast("int").alias("rank"), "street", "deals")
    )


def top_streets_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten streets with most unique deals in each neighborhood."""
    return top_streets(_store(spark, folder))


def _captured_deals(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    return history_of_listings(
        read_table(spark, folder, "row_captures"), read_table(spark, folder, "panel_captures"), rule
    )


def hash_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct deal keys sharing one fingerprint within a neighborhood."""
    cols = ["neighborhood", *KEY_FIELDS]
    keys = _store(spark, folder).select(*cols).unionByName(
        _captured_deals(spark, folder, DATE_RULE).select(*cols)
    ).distinct()
    return (
        keys.withColumn("record_hash", record_hash(*KEY_FIELDS))
        .groupBy("neighborhood", "record_hash")
        .agg(F.count(F.lit(1)).alias("n_keys"))
        .filter(F.col("n_keys") >= 2)
    )


def approx_price_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price quartiles per neighborhood over stored and captured deals.

    ``percentile_approx`` keeps a mergeable sketch per group, so the aggregate combines map-side.
    """
    prices = _store(spark, folder).select("neighborhood", "price").unionByName(
        _captured_deals(spark, folder, DATE_RULE).select("neighborhood", "price")
    ).select("neighborhood", parse_amount("price").alias("p")).filter(F.col("p").isNotNull())
    q = F.percentile_approx("p", [0.25, 0.5, 0.75], 10000)
    return prices.groupBy("neighborhood").agg(q.alias("q")).select(
        "neighborhood", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def property_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (sale_date, price_ils) per property (neighborhood, address, parcel), parcel non-empty."""
    cols = ["neighborhood", "address", "parcel", "deal_date", "price"]
    deals = _store(spark, folder).select(*cols).unionByName(_captured_deals(spark, folder, PAIR_RULE).select(*cols))
    return (
        deals.filter(F.col("parcel") != "")
        .select("neighborhood", "address", "parcel", parse_date("deal_date").alias("sale_date"),
                parse_amount("price").alias("price_ils"))
        .filter(F.col("sale_date").isNotNull() & F.col("price_ils").isNotNull())
        .distinct()
    )


def property_sale_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each property's distinct sales in date order, numbered from 1."""
    w = Window.partitionBy("neighborhood", "address", "parcel").orderBy("sale_date", "price_ils")
    return property_sales(spark, folder).select(
        "neighborhood", "address", "parcel", F.row_number().over(w).cast("int").alias("seq"), "sale_date", "price_ils"
    )


def repeat_sales_pairs(history: DataFrame) -> DataFrame:
    """Consecutive sales of one property on different dates: price ratio and years between."""
    w = Window.partitionBy("neighborhood", "address", "parcel").orderBy("seq")
    prev_date, prev_price = F.lag("sale_date").over(w), F.lag("price_ils").over(w)
    return (
        history.select("*", prev_date.alias("_pd"), prev_price.alias("_pp"))
        .filter(F.col("_pd").isNotNull() & (F.col("_pd") != F.col("sale_date")))
        .select(
            "neighborhood", "address", "parcel", "seq",
            F.try_divide(F.col("price_ils"), F.col("_pp")).alias("ratio"),
            (F.datediff("sale_date", "_pd") / 365.25).alias("years"),
            F.col("_pd").alias("prev_date"), "sale_date",
        )
    )


def repeat_sales_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive sale pairs of each property with price ratio and years between."""
    return repeat_sales_pairs(property_sale_history_job(spark, folder)).select(
        "neighborhood", "address", "parcel", "seq", "ratio", "years"
    )
