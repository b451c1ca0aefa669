"""DuckDB SQL for the collection jobs, over the stored tables as views."""

from __future__ import annotations

from dealtrail.oracle import cell_sql, hash_sql

_FIELDS = ", ".join(
    f"{cell_sql('r.cells', i)} AS {name}"
    for name, i in [("address", 1), ("area_sqm", 2), ("deal_date", 3), ("price", 4), ("parcel", 5),
                    ("property_type", 6), ("rooms", 7), ("floor", 8)]
)
_DETAILS = ", ".join(
    f"CASE WHEN pn.detail_status = 'ok' THEN {cell_sql('pn.detail_cells', i)} END AS {name}"
    for name, i in [("build_year", 3), ("price_per_sqm", 4), ("building_floors", 5)]
)


def collection_candidates_sql(run_filter: str) -> str:
    """Candidate deals of cell runs matching ``run_filter`` (a condition on capture_runs r)."""
    return f"""
runs AS (
  SELECT r.run_id, r.neighborhood, r.started_at,
         CASE WHEN r.mode = 'search' THEN 'pair' ELSE 'date' END AS rule
  FROM capture_runs r WHERE r.storage = 'cells' AND {run_filter}
),
pages AS (
  SELECT p.run_id, p.page_num, bool_and(p.load_ok) AS load_ok, bool_and(p.has_next) AS has_next
  FROM page_captures p WHERE p.run_id IN (SELECT run_id FROM runs) GROUP BY p.run_id, p.page_num
),
rowpages AS (SELECT DISTINCT run_id, page_num FROM row_captures),
walk AS (
  SELECT pg.run_id, pg.page_num, pg.has_next,
         (pg.page_num = row_number() OVER (PARTITION BY pg.run_id ORDER BY pg.page_num))
           AND pg.load_ok AND rp.run_id IS NOT NULL AS good
  FROM pages pg LEFT JOIN rowpages rp ON rp.run_id = pg.run_id AND rp.page_num = pg.page_num
  WHERE pg.page_num <= 100
),
walk2 AS (
  SELECT run_id, page_num,
         min(CASE WHEN good THEN 1 ELSE 0 END) OVER (PARTITION BY run_id ORDER BY page_num
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS all_good,
         coalesce(min(CASE WHEN has_next THEN 1 ELSE 0 END) OVER (PARTITION BY run_id ORDER BY page_num
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS next_before
  FROM walk
),
kept AS (SELECT run_id, page_num FROM walk2 WHERE all_good = 1 AND next_before = 1),
rws AS (
  SELECT DISTINCT ON (rc.run_id, rc.page_num, rc.row_idx) rc.run_id, rc.page_num, rc.row_idx, rc.cells
  FROM row_captures rc JOIN kept k ON k.run_id = rc.run_id AND k.page_num = rc.page_num
  WHERE rc.row_idx >= 1 AND rc.error IS NULL AND rc.cells IS NOT NULL AND rc.has_arrow
),
pnl AS (SELECT DISTINCT ON (run_id, page_num, row_idx) * FROM panel_captures),
listing AS (
  SELECT r.run_id, r.page_num, r.row_idx, ru.neighborhood, ru.started_at, ru.rule,
         {_FIELDS}, {_DETAILS},
         CASE WHEN pn.detail_status = 'ok' THEN pn.detail_cells END AS dc
  FROM rws r JOIN runs ru ON ru.run_id = r.run_id
  LEFT JOIN pnl pn ON pn.run_id = r.run_id AND pn.page_num = r.page_num AND pn.row_idx = r.row_idx
),
steps AS (
  SELECT run_id, page_num, row_idx, rule, k,
         {cell_sql('dc', '8 + 2 * k')} AS d, {cell_sql('dc', '9 + 2 * k')} AS p
  FROM (SELECT *, unnest(range(0, CAST(ceil(greatest(len(dc) - 8, 0) / 2.0) AS BIGINT) + 1)) AS k
        FROM listing WHERE dc IS NOT NULL)
),
stops AS (
  SELECT run_id, page_num, row_idx,
         min(CASE WHEN (rule = 'date' AND d = '') OR (d = '' AND p = '') THEN k END) AS stop_k
  FROM steps GROUP BY run_id, page_num, row_idx
),
deals AS (
  SELECT neighborhood, started_at, run_id, page_num, row_idx, 0 AS deal_idx, address, area_sqm,
         deal_date, price, parcel, property_type, rooms, floor, build_year, price_per_sqm, building_floors
  FROM listing
  UNION ALL
  SELECT l.neighborhood, l.started_at, l.run_id, l.page_num, l.row_idx, CAST(s.k + 1 AS INTEGER), l.address,
         l.area_sqm, CASE WHEN s.d = '' THEN l.deal_date ELSE s.d END,
         CASE WHEN s.p = '' THEN l.price ELSE s.p END, l.parcel, l.property_type, l.rooms, l.floor,
         l.build_year, l.price_per_sqm, l.building_floors
  FROM steps s JOIN stops st USING (run_id, page_num, row_idx)
  JOIN listing l USING (run_id, page_num, row_idx)
  WHERE s.k < st.stop_k
),
cands AS (SELECT *, {hash_sql()} AS record_hash FROM deals)"""


def first_wins_sql(run_filter: str, columns: str) -> str:
    """First candidate per (neighborhood, record_hash) of runs matching ``run_filter``."""
    return f"""WITH {collection_candidates_sql(run_filter)},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY neighborhood, record_hash
                               ORDER BY started_at, run_id, page_num, row_idx, deal_idx) AS rn
  FROM cands
)
SELECT {columns} FROM ranked WHERE rn = 1"""


_DEAL_COLUMNS = (
    "neighborhood, record_hash, address, area_sqm, deal_date, price, parcel, property_type, rooms, "
    "floor, build_year, price_per_sqm, building_floors, run_id, page_num, row_idx, deal_idx"
)
_LISTED = "r.neighborhood IN (SELECT area_name FROM areas WHERE in_work_list)"

# Unique deals of the id-mode collection of listed neighborhoods.
COLLECT_BY_ID_SQL = first_wins_sql(f"r.mode = 'id' AND {_LISTED}", _DEAL_COLUMNS)

# Unique deals of the search-mode collection of listed neighborhoods.
COLLECT_BY_SEARCH_SQL = first_wins_sql(f"r.mode = 'search' AND {_LISTED}", _DEAL_COLUMNS)
