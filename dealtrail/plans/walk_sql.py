"""DuckDB SQL for the page jobs."""

from __future__ import annotations

# Class attribute holding the token mainTable, as an RE2 pattern.
_MAIN_TABLE = r"""class\s*=\s*("([^"]*\s)?mainTable(\s[^"]*)?"|'([^']*\s)?mainTable(\s[^']*)?')"""

PAGE_SCAN_SQL = """
SELECT run_id, page_num, min(neighborhood) AS neighborhood, bool_and(load_ok) AS load_ok,
       bool_and(has_next) AS has_next, min(captured_at) AS captured_at,
       bool_or(html IS NOT NULL) AS has_html, count(*) AS copies
FROM page_captures GROUP BY run_id, page_num"""

PAGE_CAP_SQL = "SELECT DISTINCT run_id, page_num FROM page_captures WHERE page_num <= 100"

_PAGES = f"""
pg AS (
  SELECT p.run_id, p.page_num, bool_and(p.load_ok) AS load_ok, bool_and(p.has_next) AS has_next,
         bool_or(coalesce(regexp_matches(p.html, '{_MAIN_TABLE.replace("'", "''")}'), false)) AS html_table
  FROM page_captures p GROUP BY p.run_id, p.page_num
),
pt AS (
  SELECT pg.*, r.storage,
         CASE WHEN r.storage = 'cells'
              THEN EXISTS (SELECT 1 FROM row_captures rc WHERE rc.run_id = pg.run_id AND rc.page_num = pg.page_num)
              ELSE html_table END AS has_table
  FROM pg JOIN capture_runs r USING (run_id)
),
w AS (
  SELECT *, min(CASE WHEN page_num = rn AND load_ok AND has_table THEN 1 ELSE 0 END)
              OVER (PARTITION BY run_id ORDER BY page_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS good,
            coalesce(min(CASE WHEN has_next THEN 1 ELSE 0 END)
              OVER (PARTITION BY run_id ORDER BY page_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS nb
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page_num) AS rn FROM pt WHERE page_num <= 100)
),
kept AS (SELECT run_id, page_num FROM w WHERE good = 1 AND nb = 1)"""

PAGE_PREFIX_SQL = f"WITH {_PAGES} SELECT run_id, page_num FROM kept"

RUN_COVERAGE_SQL = f"""WITH {_PAGES},
kc AS (SELECT run_id, count(*) AS kept FROM kept GROUP BY run_id),
s AS (
  SELECT r.run_id, r.neighborhood, r.first_load_ok, coalesce(kc.kept, 0) AS kept,
         (SELECT count(*) FROM pt WHERE pt.run_id = r.run_id) AS stored
  FROM capture_runs r LEFT JOIN kc USING (run_id)
),
f AS (
  SELECT s.*,
    EXISTS (SELECT 1 FROM pt WHERE pt.run_id = s.run_id AND pt.page_num = 101) AS p101,
    EXISTS (SELECT 1 FROM pt WHERE pt.run_id = s.run_id AND pt.page_num = s.kept + 1 AND NOT pt.load_ok) AS after_failed,
    EXISTS (SELECT 1 FROM pt WHERE pt.run_id = s.run_id AND pt.page_num = s.kept + 1 AND pt.load_ok AND NOT pt.has_table) AS after_nt,
    EXISTS (SELECT 1 FROM pt WHERE pt.run_id = s.run_id AND pt.page_num = s.kept AND NOT pt.has_next) AS last_nn,
    EXISTS (SELECT 1 FROM pt WHERE pt.run_id = s.run_id AND pt.page_num > s.kept) AS more
  FROM s
)
SELECT run_id, neighborhood, stored, kept,
       CASE WHEN NOT first_load_ok THEN 'first_load'
            WHEN kept = 100 AND p101 THEN 'cap'
            WHEN after_failed THEN 'load'
            WHEN after_nt THEN 'no_table'
            WHEN last_nn AND more THEN 'no_next'
            ELSE 'end' END AS stop
FROM f"""

LATE_PAGES_SQL = """
SELECT a.run_id, a.page_num, max(epoch_us(a.captured_at) - epoch_us(b.captured_at)) / 1e6 AS delay_s
FROM page_captures a JOIN page_captures b
  ON a.run_id = b.run_id AND b.page_num > a.page_num AND b.captured_at < a.captured_at
GROUP BY a.run_id, a.page_num"""
