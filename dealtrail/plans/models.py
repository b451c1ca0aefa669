"""Price models: a repeat-sales index per neighborhood, and a price-per-m² regression.

Repeat-sales index (Bailey-Muth-Nourse): for consecutive sales of one property in years a < b,
``log(p_b / p_a) = beta_b - beta_a + error``. The least-squares normal equations ``X'X beta = X'y``
are sums of per-pair contributions, so Spark aggregates them per (neighborhood, year, year)
(map-side combined); each neighborhood's system is then only years x years and is solved in one
``applyInPandas`` call. The first year of each neighborhood is the base (index 100).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.functions.typed import parse_int
from dealtrail.plans.store import priced_unique_deals, property_sale_history_job, repeat_sales_pairs
from dealtrail.sources.tables import read_table

INDEX_SCHEMA = "neighborhood string, year int, index double, pairs bigint"


def index_pairs(pairs: DataFrame) -> DataFrame:
    """Repeat-sale pairs in different years with a positive ratio: neighborhood, ``a``, ``b``, ``y``."""
    return pairs.filter((F.col("ratio") > 0) & (F.year("prev_date") != F.year("sale_date"))).select(
        "neighborhood", F.year("prev_date").alias("a"), F.year("sale_date").alias("b"), F.ln("ratio").alias("y")
    )


def normal_equations(pairs: DataFrame) -> DataFrame:
    """Entries of X'X (``j`` a year) and X'y (``j`` = -1) per neighborhood and year ``i``."""
    a, b, y = F.col("a"), F.col("b"), F.col("y")

    def e(i, j, v):
        return F.struct(i.alias("i"), j.alias("j"), v.cast("double").alias("v"))

    terms = F.array(
        e(a, a, F.lit(1)), e(b, b, F.lit(1)), e(a, b, F.lit(-1)), e(b, a, F.lit(-1)),
        e(a, F.lit(-1), -y), e(b, F.lit(-1), y),
    )
    return (
        index_pairs(pairs).select("neighborhood", F.explode(terms).alias("t"))
        .groupBy("neighborhood", "t.i", "t.j").agg(F.sum("t.v").alias("v"))
    )


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    years = sorted(set(pdf["i"]))
    if not years:
        return pd.DataFrame(columns=["neighborhood", "year", "index", "pairs"])
    pos = {yr: k for k, yr in enumerate(years)}
    n = len(years)
    xtx, xty = np.zeros((n, n)), np.zeros(n)
    for i, j, v in zip(pdf["i"], pdf["j"], pdf["v"]):
        if j == -1:
            xty[pos[i]] += v
        else:
            xtx[pos[i], pos[j]] += v
    beta = np.zeros(n)
    if n > 1:
        beta[1:] = np.linalg.lstsq(xtx[1:, 1:], xty[1:], rcond=None)[0]
    pairs = np.diag(xtx)
    return pd.DataFrame({
        "neighborhood": pdf["neighborhood"].iloc[0], "year": years, "index": 100.0 * np.exp(beta),
        "pairs": pairs.astype("int64"),
    })


def repeat_sales_index(pairs: DataFrame) -> DataFrame:
    """Yearly price index per neighborhood (base year 100) with the pairs touching each year."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return normal_equations(pairs).groupBy("neighborhood").applyInPandas(_solve, INDEX_SCHEMA)


def repeat_sales_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly repeat-sales price index per neighborhood from stored and captured sales."""
    return repeat_sales_index(repeat_sales_pairs(property_sale_history_job(spark, folder)))


# Share of properties held out from training, chosen by a hash of the property.
HELD_OUT = 0.2


def model_frame(store: DataFrame) -> DataFrame:
    """Unique priced deals with area > 0: features, target ``ppsqm`` and a property-level split."""
    d = priced_unique_deals(store).filter(F.col("area") > 0)
    unit = F.xxhash64("neighborhood", "address", "parcel").bitwiseAND(F.lit(0x7FFFFFFF).cast("bigint")) / F.lit(float(0x7FFFFFFF))
    return d.select(
        "neighborhood", "address", "parcel", "sale_date", "area",
        F.coalesce("rooms", F.lit(-1.0)).alias("rooms"),
        F.coalesce(F.col("floor_num").cast("double"), F.lit(-1.0)).alias("floor_num"),
        F.coalesce(F.col("build_year").cast("double"), F.lit(-1.0)).alias("build_year"),
        F.coalesce(parse_int("building_floors").cast("double"), F.lit(-1.0)).alias("building_floors"),
        F.year("sale_date").cast("double").alias("sale_year"),
        F.coalesce(F.col("property_type"), F.lit("")).alias("property_type"),
        (F.col("price_ils") / F.col("area")).alias("ppsqm"),
        (unit < HELD_OUT).alias("held_out"),
    )


def fit_price_model(frame: DataFrame, max_iter: int = 40):
    """Gradient-boosted trees on log price per m², trained on the rows not held out."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in ("neighborhood", "property_type")]
    feats = ["area", "rooms", "floor_num", "build_year", "building_floors", "sale_year", "neighborhood_ix", "property_type_ix"]
    asm = VectorAssembler(inputCols=feats, outputCol="features")
    # A split of a categorical feature needs a bin for each value and one for unseen values.
    values = frame.agg(F.greatest(F.count_distinct("neighborhood"), F.count_distinct("property_type"))).first()[0]
    gbt = GBTRegressor(featuresCol="features", labelCol="log_ppsqm", maxIter=max_iter, maxDepth=5, maxBins=max(64, values + 2), seed=7)
    train = frame.filter(~F.col("held_out")).withColumn("log_ppsqm", F.ln("ppsqm")).persist()
    try:
        return Pipeline(stages=[*idx, asm, gbt]).fit(train)
    finally:
        train.unpersist()


def price_model(store: DataFrame) -> DataFrame:
    """Held-out deals with their actual and predicted price per m²."""
    frame = model_frame(store)
    model = fit_price_model(frame)
    pred = model.transform(frame.filter("held_out"))
    return pred.select(
        "neighborhood", "address", "parcel", "sale_date", "area", F.col("ppsqm").alias("actual_ppsqm"),
        F.exp("prediction").alias("predicted_ppsqm"),
    )


def price_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Price per m² model learned from property features, predicting held-out properties."""
    return price_model(read_table(spark, folder, "deal_store"))
