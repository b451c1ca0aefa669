"""Each deal-store job equals its DuckDB SQL."""

import pytest

from dealtrail.plans import market, store, store_sql
from tests.conftest import assert_same_rows, duck

CASES = {
    "record_hash": (store.record_hash_job, store_sql.RECORD_HASH_SQL),
    "fingerprint_check": (store.fingerprint_check_job, store_sql.FINGERPRINT_CHECK_SQL),
    "dedup_by_hash": (store.dedup_by_hash_job, store_sql.DEDUP_BY_HASH_SQL),
    "dedup_by_key": (store.dedup_by_key_job, store_sql.DEDUP_BY_KEY_SQL),
    "arrival_order": (store.arrival_order_job, store_sql.ARRIVAL_ORDER_SQL),
    "typed_deals": (store.typed_deals_job, store_sql.TYPED_DEALS_SQL),
    "price_per_sqm_check": (store.price_per_sqm_check_job, store_sql.PRICE_PER_SQM_CHECK_SQL),
    "neighborhood_price_stats": (store.neighborhood_price_stats_job, store_sql.NEIGHBORHOOD_PRICE_STATS_SQL),
    "deal_anomalies": (store.deal_anomalies_job, store_sql.DEAL_ANOMALIES_SQL),
    "property_type_mix": (store.property_type_mix_job, store_sql.PROPERTY_TYPE_MIX_SQL),
    "top_streets": (store.top_streets_job, store_sql.TOP_STREETS_SQL),
    "hash_collisions": (store.hash_collisions_job, store_sql.HASH_COLLISIONS_SQL),
    "property_sale_history": (store.property_sale_history_job, store_sql.PROPERTY_SALE_HISTORY_SQL),
    "repeat_sales_pairs": (store.repeat_sales_pairs_job, store_sql.REPEAT_SALES_PAIRS_SQL),
    "sale_frequency": (market.sale_frequency_job, store_sql.SALE_FREQUENCY_SQL),
    "ppsqm_by_type_year": (market.ppsqm_by_type_year_job, store_sql.PPSQM_BY_TYPE_YEAR_SQL),
    "capture_freshness": (market.capture_freshness_job, store_sql.CAPTURE_FRESHNESS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_arrival_order_spreads_hot_neighborhood(spark, sf01):
    """The ordinal is exact even when the rows are cut into many range partitions."""
    from dealtrail.operators.ordering import ordinal_within
    from dealtrail.sources.tables import read_table

    rows = read_table(spark, sf01, "deal_store").select("neighborhood", "run_id", "page_num", "row_idx", "deal_idx")
    got = ordinal_within(rows, ["neighborhood"], ["run_id", "page_num", "row_idx", "deal_idx"])
    assert_same_rows(got, duck(sf01), store_sql.ARRIVAL_ORDER_SQL)


def test_approx_price_quantiles_within_rank_bound(spark, sf01):
    """Each returned quartile's rank among the neighborhood's prices is within 1% of the exact rank."""
    con = duck(sf01)
    prices = store.approx_price_quantiles_job(spark, sf01).collect()
    exact = {}
    sql = f"""SELECT neighborhood, {store_sql._amount('price')} AS p FROM (
        SELECT neighborhood, price FROM deal_store
        UNION ALL SELECT * FROM {store_sql._captured('date', 'neighborhood, price')})"""
    for nb, p in con.execute(sql).fetchall():
        if p is not None:
            exact.setdefault(nb, []).append(p)
    assert {r.neighborhood for r in prices} == set(exact)
    for r in prices:
        vals = sorted(exact[r.neighborhood])
        n = len(vals)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.neighborhood, q, v)
