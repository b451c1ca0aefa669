"""DuckDB SQL for the jobs over captured rows and panels."""

from __future__ import annotations

from dealtrail.oracle import WS_CLASS, cell_sql, strip_sql

_LISTING = [("address", 1), ("area_sqm", 2), ("deal_date", 3), ("price", 4), ("parcel", 5),
            ("property_type", 6), ("rooms", 7), ("floor", 8)]

# Stripped cells 0-8 of every row with cells.
CELL_AT_SQL = f"""
SELECT run_id, page_num, row_idx, CAST(i AS INTEGER) AS i, {cell_sql('cells', 'i')} AS value
FROM (SELECT *, unnest(range(0, 9)) AS i FROM row_captures WHERE cells IS NOT NULL)"""

# Named listing fields of every data row with cells.
PROJECT_LISTING_SQL = f"""
SELECT run_id, page_num, row_idx, {", ".join(f"{cell_sql('cells', i)} AS {n}" for n, i in _LISTING)}
FROM row_captures WHERE row_idx >= 1 AND cells IS NOT NULL"""

# Named detail fields of every distinct panel.
PROJECT_DETAILS_SQL = f"""
SELECT run_id, page_num, row_idx, detail_status,
       CASE WHEN detail_status = 'ok' THEN {cell_sql('detail_cells', 3)} END AS build_year,
       CASE WHEN detail_status = 'ok' THEN {cell_sql('detail_cells', 4)} END AS price_per_sqm,
       CASE WHEN detail_status = 'ok' THEN {cell_sql('detail_cells', 5)} END AS building_floors,
       CAST(CASE WHEN detail_status = 'ok' THEN greatest(ceil((coalesce(len(detail_cells), 0) - 8) / 2.0), 0)
            ELSE 0 END AS INTEGER) AS history_pairs
FROM (SELECT DISTINCT ON (run_id, page_num, row_idx) * FROM panel_captures)"""

# Every distinct data row with its panel status and cells.
ATTACH_DETAILS_SQL = """
SELECT r.run_id, r.page_num, r.row_idx, coalesce(p.detail_status, 'missing') AS detail_status,
       CASE WHEN p.detail_status = 'ok' THEN p.detail_cells END AS detail_cells
FROM (SELECT DISTINCT run_id, page_num, row_idx FROM row_captures WHERE row_idx >= 1) r
LEFT JOIN (SELECT DISTINCT ON (run_id, page_num, row_idx) * FROM panel_captures) p
  USING (run_id, page_num, row_idx)"""

SKIP_HEADER_ROW_SQL = "SELECT run_id, page_num, row_idx, cells, has_arrow FROM row_captures WHERE row_idx >= 1"

REQUIRE_EXPANDABLE_SQL = """
SELECT run_id, page_num, row_idx FROM row_captures
WHERE row_idx >= 1 AND error IS NULL AND cells IS NOT NULL AND has_arrow"""

QUARANTINE_ROWS_SQL = """
SELECT run_id, page_num, row_idx, neighborhood,
       CASE WHEN error IS NOT NULL OR cells IS NULL THEN 'error'
            WHEN NOT has_arrow THEN 'no_arrow'
            WHEN len(cells) < 9 THEN 'short' END AS reason
FROM (SELECT DISTINCT ON (run_id, page_num, row_idx) * FROM row_captures WHERE row_idx >= 1)"""

ROWS_PER_PAGE_SQL = """
SELECT min(neighborhood) AS neighborhood, run_id, page_num, count(DISTINCT row_idx) AS rows
FROM row_captures GROUP BY run_id, page_num"""

MISSING_PANELS_SQL = """
SELECT l.neighborhood, count(*) AS listings,
       count(*) FILTER (WHERE p.detail_status = 'error') AS error,
       count(*) FILTER (WHERE p.detail_status = 'missing') AS missing,
       count(*) FILTER (WHERE p.detail_status IS NULL) AS absent
FROM (SELECT DISTINCT ON (run_id, page_num, row_idx) * FROM row_captures
      WHERE row_idx >= 1 AND error IS NULL AND has_arrow) l
LEFT JOIN (SELECT DISTINCT ON (run_id, page_num, row_idx) * FROM panel_captures) p
  USING (run_id, page_num, row_idx)
GROUP BY l.neighborhood"""


def history_sql(rule: str, select: str, where: str = "TRUE") -> str:
    """Every listing with cells expanded by ``rule`` ('date' or 'pair'); ``select`` picks the columns."""
    stop = "d = ''" if rule == "date" else "d = '' AND p = ''"
    return f"""
WITH l AS (
  SELECT r.run_id, r.page_num, r.row_idx, r.neighborhood, {cell_sql('r.cells', 1)} AS address,
         {cell_sql('r.cells', 5)} AS parcel, {cell_sql('r.cells', 3)} AS bd, {cell_sql('r.cells', 4)} AS bp,
         CASE WHEN pn.detail_status = 'ok' THEN pn.detail_cells END AS dc
  FROM (SELECT DISTINCT ON (run_id, page_num, row_idx) * FROM row_captures
        WHERE row_idx >= 1 AND cells IS NOT NULL) r
  LEFT JOIN (SELECT DISTINCT ON (run_id, page_num, row_idx) * FROM panel_captures) pn
    USING (run_id, page_num, row_idx)
),
s AS (
  SELECT run_id, page_num, row_idx, neighborhood, address, parcel, bd, bp, k, {cell_sql('dc', '8 + 2 * k')} AS d, {cell_sql('dc', '9 + 2 * k')} AS p
  FROM (SELECT *, unnest(range(0, CAST(ceil(greatest(len(dc) - 8, 0) / 2.0) AS BIGINT) + 1)) AS k
        FROM l WHERE dc IS NOT NULL)
),
st AS (SELECT run_id, page_num, row_idx, min(CASE WHEN {stop} THEN k END) AS stop_k FROM s GROUP BY ALL),
deals AS (
  SELECT run_id, page_num, row_idx, neighborhood, address, parcel, 0 AS deal_idx, bd AS deal_date, bp AS price,
         NULL AS date_from, NULL AS price_from FROM l
  UNION ALL
  SELECT s.run_id, s.page_num, s.row_idx, s.neighborhood, s.address, s.parcel, CAST(s.k + 1 AS INTEGER),
         CASE WHEN d = '' THEN bd ELSE d END, CASE WHEN p = '' THEN bp ELSE p END,
         CASE WHEN d = '' THEN 'listing' ELSE 'own' END, CASE WHEN p = '' THEN 'listing' ELSE 'own' END
  FROM s JOIN st USING (run_id, page_num, row_idx) WHERE s.k < st.stop_k
)
SELECT {select} FROM deals WHERE {where}"""


EXPLODE_HISTORY_DATE_SQL = history_sql("date", "run_id, page_num, row_idx, deal_idx, deal_date, price")
EXPLODE_HISTORY_PAIR_SQL = history_sql("pair", "run_id, page_num, row_idx, deal_idx, deal_date, price")
FILL_FROM_PARENT_SQL = history_sql(
    "pair", "run_id, page_num, row_idx, deal_idx, date_from, price_from", "deal_idx >= 1"
)

# Addresses differing only in white space or bidi marks within a neighborhood.
NEAR_DUPLICATE_ADDRESSES_SQL = f"""
WITH raw AS (
  SELECT DISTINCT neighborhood, cells[2] AS raw FROM row_captures
  WHERE row_idx >= 1 AND cells IS NOT NULL AND cells[2] IS NOT NULL
),
n AS (
  SELECT neighborhood,
         {strip_sql(f"regexp_replace(regexp_replace(raw, '[\\x{{200e}}\\x{{200f}}]', '', 'g'), '{WS_CLASS}+', ' ', 'g')")} AS norm
  FROM raw
)
SELECT neighborhood, norm, count(*) AS variants FROM n GROUP BY ALL HAVING count(*) >= 2"""
