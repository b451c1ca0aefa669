"""DuckDB SQL for the deal-store jobs."""

from __future__ import annotations

from dealtrail.oracle import WS_CLASS, hash_sql, strip_sql

RECORD_HASH_SQL = f"""
SELECT run_id, page_num, row_idx, deal_idx, {hash_sql()} AS computed_hash,
       {hash_sql()} = record_hash AS matches
FROM deal_store"""

FINGERPRINT_CHECK_SQL = f"""
SELECT neighborhood, count(*) AS rows,
       count(*) FILTER (WHERE record_hash IS NULL) AS null_hash,
       count(*) FILTER (WHERE record_hash IS NOT NULL AND record_hash <> {hash_sql()}) AS wrong_hash,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT address, deal_date, price, parcel FROM deal_store d2
                                          WHERE d2.neighborhood = d.neighborhood)) AS repeated_keys
FROM deal_store d GROUP BY neighborhood"""

DEDUP_BY_HASH_SQL = """
SELECT neighborhood, record_hash, address, deal_date, price, price_per_sqm, run_id, page_num, row_idx, deal_idx
FROM (SELECT *, row_number() OVER (PARTITION BY neighborhood, record_hash
                                   ORDER BY run_id, page_num, row_idx, deal_idx) AS rn
      FROM deal_store WHERE record_hash IS NOT NULL)
WHERE rn = 1"""

_UNIQUE = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY neighborhood, address, deal_date, price, parcel
                                   ORDER BY run_id, page_num, row_idx, deal_idx) AS rn FROM deal_store) WHERE rn = 1)"""

DEDUP_BY_KEY_SQL = f"""
SELECT neighborhood, address, deal_date, price, parcel, record_hash, run_id, page_num, row_idx, deal_idx
FROM {_UNIQUE}"""

ARRIVAL_ORDER_SQL = """
SELECT neighborhood, run_id, page_num, row_idx, deal_idx,
       row_number() OVER (PARTITION BY neighborhood ORDER BY run_id, page_num, row_idx, deal_idx) AS ordinal
FROM deal_store"""


def _amount(c: str) -> str:
    compact = f"regexp_replace(regexp_replace({c}, '[,{WS_CLASS[1:-1]}]', '', 'g'), '^\\p{{Sc}}', '')"
    return f"CASE WHEN regexp_matches({compact}, '^[0-9]+$') THEN TRY_CAST({compact} AS BIGINT) END"


def _decimal(c: str) -> str:
    s = strip_sql(c)
    return f"CASE WHEN regexp_matches({s}, '^-?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST({s} AS DOUBLE) END"


def _typed(keep: str) -> str:
    d = strip_sql("deal_date")
    b = strip_sql("build_year")
    f = strip_sql("floor")
    return f"""{keep},
  CASE WHEN regexp_matches({d}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN CAST(try_strptime({d}, '%d/%m/%Y') AS DATE) END AS sale_date,
  {_amount('price')} AS price_ils, {_amount('price_per_sqm')} AS price_per_sqm_ils,
  {_decimal('area_sqm')} AS area, {_decimal('rooms')} AS rooms,
  CASE WHEN regexp_matches({b}, '^[0-9]+$') THEN TRY_CAST({b} AS INTEGER) END AS build_year,
  CASE WHEN {f} = 'קרקע' THEN 0 WHEN regexp_matches({f}, '^-?[0-9]+$') THEN TRY_CAST({f} AS INTEGER) END AS floor_num"""


TYPED_DEALS_SQL = f"SELECT {_typed('run_id, page_num, row_idx, deal_idx')} FROM deal_store"

PRICE_PER_SQM_CHECK_SQL = f"""
SELECT neighborhood, deal_idx > 0 AS is_history, count(*) AS rows,
       count(*) FILTER (WHERE abs(price_per_sqm_ils / (price_ils / area) - 1) > 0.05) AS off_rows
FROM (SELECT {_typed('neighborhood, deal_idx')} FROM deal_store)
WHERE price_ils IS NOT NULL AND price_per_sqm_ils IS NOT NULL AND area > 0
GROUP BY ALL"""

_PRICED = f"""(SELECT *, year(sale_date) AS year FROM (SELECT {_typed('neighborhood, address, parcel, property_type')} FROM {_UNIQUE})
  WHERE sale_date IS NOT NULL AND price_ils IS NOT NULL)"""

NEIGHBORHOOD_PRICE_STATS_SQL = f"""
SELECT neighborhood, CAST(year AS INTEGER) AS year, count(*) AS deals,
       CAST(quantile_disc(price_ils, 0.5) AS BIGINT) AS median_price, avg(price_ils) AS mean_price,
       avg(CASE WHEN area > 0 THEN price_ils / area END) AS mean_ppsqm
FROM {_PRICED} GROUP BY neighborhood, year"""

DEAL_ANOMALIES_SQL = f"""
WITH d AS (SELECT *, price_ils / area AS ppsqm FROM {_PRICED} WHERE area > 0),
g AS (SELECT neighborhood, year, avg(ppsqm) AS m, stddev_pop(ppsqm) AS s FROM d GROUP BY ALL
      HAVING count(*) >= 10 AND stddev_pop(ppsqm) > 0)
SELECT d.neighborhood, address, parcel, sale_date, price_ils, (ppsqm - m) / s AS z
FROM d JOIN g USING (neighborhood, year) WHERE abs(ppsqm - m) > 3 * s"""

PROPERTY_TYPE_MIX_SQL = f"""
SELECT neighborhood, property_type, deals, deals / sum(deals) OVER (PARTITION BY neighborhood) AS share
FROM (SELECT neighborhood, {strip_sql('property_type')} AS property_type, count(*) AS deals
      FROM {_UNIQUE} GROUP BY ALL)"""

_STREET = strip_sql(f"regexp_replace({strip_sql(f'regexp_replace({strip_sql("address")}, ' + "'(?s),.*$', '')")}, '[0-9]+$', '')")

TOP_STREETS_SQL = f"""
SELECT neighborhood, CAST(rank AS INTEGER) AS rank, street, deals FROM (
  SELECT *, row_number() OVER (PARTITION BY neighborhood ORDER BY deals DESC, street) AS rank
  FROM (SELECT neighborhood, {_STREET} AS street, count(*) AS deals FROM {_UNIQUE} GROUP BY ALL)
  WHERE street <> '')
WHERE rank <= 10"""


def _captured(rule: str, cols: str) -> str:
    from dealtrail.plans.captures_sql import history_sql

    return f"({history_sql(rule, cols)})"


HASH_COLLISIONS_SQL = f"""
SELECT neighborhood, {hash_sql()} AS record_hash, count(*) AS n_keys
FROM (SELECT neighborhood, address, deal_date, price, parcel FROM deal_store
      UNION
      SELECT * FROM {_captured('date', 'neighborhood, address, deal_date, price, parcel')})
GROUP BY neighborhood, record_hash HAVING count(*) >= 2"""

_SALES = f"""(SELECT DISTINCT neighborhood, address, parcel, sale_date, price_ils FROM (
  SELECT neighborhood, address, parcel,
         CASE WHEN regexp_matches({strip_sql('deal_date')}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
              THEN CAST(try_strptime({strip_sql('deal_date')}, '%d/%m/%Y') AS DATE) END AS sale_date,
         {_amount('price')} AS price_ils
  FROM (SELECT neighborhood, address, parcel, deal_date, price FROM deal_store
        UNION ALL SELECT * FROM {_captured('pair', 'neighborhood, address, parcel, deal_date, price')})
  WHERE parcel <> '')
 WHERE sale_date IS NOT NULL AND price_ils IS NOT NULL)"""

PROPERTY_SALE_HISTORY_SQL = f"""
SELECT neighborhood, address, parcel,
       CAST(row_number() OVER (PARTITION BY neighborhood, address, parcel ORDER BY sale_date, price_ils) AS INTEGER) AS seq,
       sale_date, price_ils
FROM {_SALES}"""

REPEAT_SALES_PAIRS_SQL = f"""
SELECT neighborhood, address, parcel, seq, price_ils / pp AS ratio, (sale_date - pd) / 365.25 AS years
FROM (SELECT *, lag(sale_date) OVER w AS pd, lag(price_ils) OVER w AS pp
      FROM ({PROPERTY_SALE_HISTORY_SQL})
      WINDOW w AS (PARTITION BY neighborhood, address, parcel ORDER BY seq))
WHERE pd IS NOT NULL AND pd <> sale_date"""

SALE_FREQUENCY_SQL = f"""
SELECT neighborhood, CAST(sales AS INTEGER) AS sales, count(*) AS properties
FROM (SELECT neighborhood, address, parcel, count(*) AS sales FROM {_SALES} GROUP BY ALL)
GROUP BY ALL"""

PPSQM_BY_TYPE_YEAR_SQL = f"""
SELECT neighborhood, property_type, CAST(year AS INTEGER) AS year, count(*) AS deals,
       quantile_disc(ppsqm, 0.5) AS median_ppsqm
FROM (SELECT neighborhood, {strip_sql('property_type')} AS property_type, year, price_ils / area AS ppsqm
      FROM {_PRICED} WHERE area > 0)
GROUP BY ALL"""

CAPTURE_FRESHNESS_SQL = """
SELECT a.area_name AS neighborhood, count(r.run_id) AS runs, count(r.run_id) FILTER (WHERE r.first_load_ok) AS ok_runs,
       min(r.started_at) AS first_started, max(r.started_at) AS last_started,
       max(r.started_at) FILTER (WHERE r.first_load_ok) AS last_ok_started
FROM areas a LEFT JOIN capture_runs r ON r.neighborhood = a.area_name
WHERE a.in_work_list GROUP BY a.area_name"""
