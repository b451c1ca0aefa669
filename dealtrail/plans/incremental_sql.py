"""DuckDB SQL for the incremental jobs."""

from __future__ import annotations

from dealtrail.oracle import hash_sql
from dealtrail.plans.captures_sql import history_sql
from dealtrail.plans.collection_sql import collection_candidates_sql

_SEEN = f"(SELECT DISTINCT neighborhood, coalesce(record_hash, {hash_sql()}) AS record_hash FROM deal_store)"
_LISTED = "r.neighborhood IN (SELECT area_name FROM areas WHERE in_work_list)"

ANTI_JOIN_SEEN_SQL = f"""
SELECT neighborhood, record_hash, run_id, page_num, row_idx, deal_idx FROM (
  SELECT *, {hash_sql()} AS record_hash FROM ({history_sql('date', 'neighborhood, address, deal_date, price, parcel, run_id, page_num, row_idx, deal_idx')})
) c
WHERE NOT EXISTS (SELECT 1 FROM {_SEEN} s WHERE s.neighborhood = c.neighborhood AND s.record_hash = c.record_hash)"""


def _new(run_filter: str) -> str:
    return f"""WITH {collection_candidates_sql(run_filter)},
fresh AS (
  SELECT * FROM cands c
  WHERE NOT EXISTS (SELECT 1 FROM {_SEEN} s WHERE s.neighborhood = c.neighborhood AND s.record_hash = c.record_hash)
),
added AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY neighborhood, record_hash
                                              ORDER BY started_at, run_id, page_num, row_idx, deal_idx) AS rn FROM fresh)
  WHERE rn = 1
)"""


APPEND_TO_STORE_SQL = f"""{_new("r.mode = 'id'")}
SELECT neighborhood, record_hash, address, deal_date, price, parcel, run_id, page_num, row_idx, deal_idx, false AS is_new
FROM deal_store
UNION ALL
SELECT neighborhood, record_hash, address, deal_date, price, parcel, run_id, page_num, row_idx, deal_idx, true
FROM added"""

INGEST_AUDIT_SQL = f"""{_new("r.mode = 'id'")},
ex AS (SELECT neighborhood, count(*) AS existing FROM deal_store GROUP BY ALL),
ca AS (SELECT neighborhood, count(*) AS candidates FROM cands GROUP BY ALL),
nw AS (SELECT neighborhood, count(*) AS new FROM added GROUP BY ALL),
st AS (SELECT neighborhood, address, deal_date, price, parcel FROM deal_store
       UNION ALL SELECT neighborhood, address, deal_date, price, parcel FROM added),
rm AS (SELECT neighborhood, count(*) - count(DISTINCT (address, deal_date, price, parcel)) AS removed FROM st GROUP BY ALL),
nb AS (SELECT neighborhood FROM ex UNION SELECT neighborhood FROM ca)
SELECT nb.neighborhood, coalesce(existing, 0) AS existing, coalesce(candidates, 0) AS candidates,
       coalesce(new, 0) AS new, coalesce(candidates, 0) - coalesce(new, 0) AS duplicates,
       coalesce(removed, 0) AS removed, coalesce(existing, 0) + coalesce(new, 0) - coalesce(removed, 0) AS total
FROM nb LEFT JOIN ex USING (neighborhood) LEFT JOIN ca USING (neighborhood)
LEFT JOIN nw USING (neighborhood) LEFT JOIN rm USING (neighborhood)"""

RUN_SUMMARY_SQL = f"""WITH {collection_candidates_sql(f"r.mode = 'id' AND {_LISTED}")},
won AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY neighborhood, record_hash
                   ORDER BY started_at, run_id, page_num, row_idx, deal_idx) AS rn FROM cands) WHERE rn = 1),
per AS (
  SELECT a.area_name AS neighborhood,
         CASE WHEN NOT EXISTS (SELECT 1 FROM capture_runs r WHERE r.neighborhood = a.area_name AND r.mode = 'id' AND r.storage = 'cells') THEN 'no_runs'
              WHEN NOT EXISTS (SELECT 1 FROM capture_runs r WHERE r.neighborhood = a.area_name AND r.mode = 'id' AND r.storage = 'cells' AND r.first_load_ok) THEN 'load_failed'
              ELSE 'ok' END AS status,
         (SELECT count(*) FROM won k WHERE k.neighborhood = a.area_name) AS deals
  FROM areas a WHERE a.in_work_list
)
SELECT * FROM per UNION ALL SELECT NULL, NULL, CAST(sum(deals) AS BIGINT) FROM per"""

HISTORY_COPY_WINNERS_SQL = f"""WITH {collection_candidates_sql(f"r.mode = 'id' AND {_LISTED}")},
won AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY neighborhood, record_hash
                   ORDER BY started_at, run_id, page_num, row_idx, deal_idx) AS rn FROM cands) WHERE rn = 1),
lst AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY neighborhood, record_hash
                   ORDER BY started_at, run_id, page_num, row_idx, deal_idx) AS rn FROM cands WHERE deal_idx = 0) WHERE rn = 1)
SELECT k.neighborhood, k.record_hash, k.price_per_sqm AS kept_ppsqm, l.price_per_sqm AS listing_ppsqm
FROM won k JOIN lst l USING (neighborhood, record_hash) WHERE k.deal_idx >= 1"""

_ALL_CELLS = f"""WITH {collection_candidates_sql("TRUE")}"""

REPLAY_OVERLAP_SQL = f"""{_ALL_CELLS},
h AS (SELECT DISTINCT neighborhood, record_hash, run_id, started_at FROM cands),
f AS (SELECT h.*, EXISTS (SELECT 1 FROM h h2 WHERE h2.neighborhood = h.neighborhood AND h2.record_hash = h.record_hash
                          AND (h2.started_at < h.started_at OR (h2.started_at = h.started_at AND h2.run_id < h.run_id))) AS seen
      FROM h)
SELECT r.run_id, r.neighborhood,
       (SELECT count(*) FROM cands c WHERE c.run_id = r.run_id) AS candidates,
       (SELECT count(*) FROM f WHERE f.run_id = r.run_id) AS distinct_hashes,
       (SELECT count(*) FROM f WHERE f.run_id = r.run_id AND f.seen) AS seen_before
FROM capture_runs r WHERE r.storage = 'cells'"""

RUN_DIFF_SQL = f"""{_ALL_CELLS},
s AS (SELECT DISTINCT run_id, record_hash FROM cands),
p AS (SELECT run_id, prev_run_id FROM (
        SELECT run_id, lag(run_id) OVER (PARTITION BY neighborhood ORDER BY started_at, run_id) AS prev_run_id
        FROM capture_runs WHERE storage = 'cells') WHERE prev_run_id IS NOT NULL)
SELECT p.run_id, p.prev_run_id,
  (SELECT count(*) FROM s a WHERE a.run_id = p.run_id
     AND NOT EXISTS (SELECT 1 FROM s b WHERE b.run_id = p.prev_run_id AND b.record_hash = a.record_hash)) AS added,
  (SELECT count(*) FROM s a WHERE a.run_id = p.prev_run_id
     AND NOT EXISTS (SELECT 1 FROM s b WHERE b.run_id = p.run_id AND b.record_hash = a.record_hash)) AS dropped
FROM p"""


def _resume_sql() -> str:
    from dealtrail.plans.snapshots_sql import _RECORDS, _key

    keys = [_key("rec", h) for h in ("כתובת", "תאריך עסקה", "מחיר", "גוש/חלקה/תת-חלקה")]
    return f"""WITH {collection_candidates_sql(f"r.mode = 'id' AND {_LISTED}")},
picked AS (SELECT * FROM {_RECORDS}),
recs AS (SELECT nb, form, seen, unnest(recs) AS rec, unnest(range(0, len(recs))) AS pos FROM picked WHERE len(recs) > 0),
restored AS (
  SELECT nb AS neighborhood, {hash_sql(*keys)} AS record_hash, 'snapshot' AS source,
         {keys[0]} AS address, {keys[1]} AS deal_date, {keys[2]} AS price, {keys[3]} AS parcel,
         0 AS src, pos AS o1, NULL::TIMESTAMPTZ AS o2, NULL::BIGINT AS o3, NULL::BIGINT AS o4, NULL::BIGINT AS o5, NULL::BIGINT AS o6
  FROM recs
),
seen AS (
  SELECT nb AS neighborhood, unnest(CAST(seen AS VARCHAR[])) AS record_hash FROM picked WHERE form = 'OBJECT' AND seen IS NOT NULL
  UNION
  SELECT nb, {hash_sql(*keys)} FROM recs WHERE form <> 'OBJECT'
),
fresh AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY neighborhood, record_hash
                 ORDER BY started_at, run_id, page_num, row_idx, deal_idx) AS rn
                 FROM cands c WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.neighborhood = c.neighborhood
                                                AND s.record_hash = c.record_hash))
  WHERE rn = 1
),
captured AS (
  SELECT neighborhood, record_hash, 'capture' AS source, address, deal_date, price, parcel,
         1, NULL::BIGINT, started_at, run_id, page_num, row_idx, deal_idx FROM fresh
),
u AS (SELECT * FROM restored UNION ALL SELECT * FROM captured)
SELECT neighborhood, record_hash, source, address, deal_date, price, parcel FROM (
  SELECT *, row_number() OVER (PARTITION BY neighborhood, address, deal_date, price, parcel
                               ORDER BY src, o1, o2, o3, o4, o5, o6) AS rk FROM u)
WHERE rk = 1"""


RESUME_COLLECTION_SQL = _resume_sql()
