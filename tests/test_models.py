"""Repeat-sales index against a direct least-squares fit; price model against a simple baseline."""

import math

import numpy as np
from pyspark.sql import functions as F

from dealtrail.plans import models, store
from dealtrail.sources.tables import read_table


def test_repeat_sales_index_matches_direct_fit(spark, sf01):
    pairs = store.repeat_sales_pairs(store.property_sale_history_job(spark, sf01))
    got = {(r.neighborhood, r.year): r["index"] for r in models.repeat_sales_index(pairs).collect()}
    rows = models.index_pairs(pairs).collect()
    by_nb = {}
    for r in rows:
        by_nb.setdefault(r.neighborhood, []).append((r.a, r.b, r.y))
    assert set(by_nb) == {nb for nb, _ in got}
    for nb, ps in by_nb.items():
        years = sorted({y for a, b, _ in ps for y in (a, b)})
        pos = {y: i for i, y in enumerate(years)}
        x = np.zeros((len(ps), len(years)))
        for k, (a, b, _) in enumerate(ps):
            x[k, pos[a]] -= 1
            x[k, pos[b]] += 1
        y = np.array([v for _, _, v in ps])
        beta = np.zeros(len(years))
        beta[1:] = np.linalg.lstsq(x[:, 1:], y, rcond=None)[0]
        for yr, bt in zip(years, beta):
            assert math.isclose(got[(nb, yr)], 100 * math.exp(bt), rel_tol=1e-6, abs_tol=1e-6)


def test_price_model_beats_neighborhood_mean(spark, sf01):
    st = read_table(spark, sf01, "deal_store")
    pred = models.price_model(st)
    frame = models.model_frame(st)
    base = frame.filter(~F.col("held_out")).groupBy("neighborhood").agg(F.avg("ppsqm").alias("base"))
    scored = pred.join(base, "neighborhood", "left").withColumn("base", F.coalesce("base", F.lit(0.0)))
    m = scored.agg(
        F.avg(F.abs(F.col("predicted_ppsqm") - F.col("actual_ppsqm"))).alias("model"),
        F.avg(F.abs(F.col("base") - F.col("actual_ppsqm"))).alias("base"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert m.n > 0 and m.model < m.base
