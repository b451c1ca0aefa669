"""DuckDB SQL for the snapshot jobs, over ``snapshot_files`` and ``areas`` as views."""

from __future__ import annotations

from dealtrail.oracle import hash_sql

_PATTERN = r"^checkpoint_(.+)_([0-9]{8})_([0-9]{6})_([0-9]+)\.json$"

_NAMES = f"""(SELECT file_name, body,
    CASE WHEN regexp_matches(file_name, '{_PATTERN}') THEN regexp_extract(file_name, '{_PATTERN}', 1) END AS nb,
    CASE WHEN regexp_matches(file_name, '{_PATTERN}')
         THEN try_strptime(regexp_extract(file_name, '{_PATTERN}', 2) || regexp_extract(file_name, '{_PATTERN}', 3),
                           '%Y%m%d%H%M%S') END AS ts,
    CASE WHEN regexp_matches(file_name, '{_PATTERN}') THEN TRY_CAST(regexp_extract(file_name, '{_PATTERN}', 4) AS BIGINT) END AS n
  FROM snapshot_files)"""

_PARSED = f"""(SELECT *, ts IS NOT NULL AND n IS NOT NULL AS name_ok,
    coalesce(json_valid(body) AND try(json_type(body)) IN ('ARRAY', 'OBJECT'), false) AS usable
  FROM {_NAMES})"""

SNAPSHOT_NAME_SQL = f"""
SELECT file_name, CASE WHEN name_ok THEN nb END AS neighborhood, CASE WHEN name_ok THEN ts END AS snapshot_ts,
       CASE WHEN name_ok THEN n END AS snapshot_num, name_ok AS ok
FROM {_PARSED}"""

_PICKS = f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nb ORDER BY ts DESC, n DESC) AS rn
                FROM {_PARSED} WHERE name_ok AND usable) WHERE rn = 1)"""

LATEST_SNAPSHOT_SQL = f"""
SELECT p.nb AS neighborhood, p.file_name, p.ts AS snapshot_ts, p.n AS snapshot_num,
       (SELECT count(*) FROM {_PARSED} b WHERE b.nb = p.nb AND b.name_ok AND NOT coalesce(json_valid(b.body), false)
          AND (b.ts > p.ts OR (b.ts = p.ts AND b.n > p.n))) AS bad_newer
FROM {_PICKS} p WHERE p.nb IN (SELECT area_name FROM areas)"""

_RECORDS = f"""(SELECT nb, file_name, n, body,
    CASE WHEN json_type(body) = 'ARRAY' THEN CAST(body AS JSON[])
         ELSE coalesce(CAST(json_extract(body, '$.data') AS JSON[]), []) END AS recs,
    json_type(body) AS form, json_extract(body, '$.seen_hashes') AS seen
  FROM {_PICKS})"""


def _key(rec: str, header: str) -> str:
    return f"json_extract_string({rec}, '$.\"{header}\"')"


RESTORE_STATE_SQL = f"""
SELECT nb AS neighborhood, file_name, n AS snapshot_num, CAST(pos AS INTEGER) AS pos,
       {_key('rec', 'כתובת')} AS address, {_key('rec', 'תאריך עסקה')} AS deal_date, {_key('rec', 'מחיר')} AS price,
       {_key('rec', 'גוש/חלקה/תת-חלקה')} AS parcel, {_key('rec', 'שנת בנייה')} AS build_year
FROM (SELECT nb, file_name, n, unnest(recs) AS rec, unnest(range(0, len(recs))) AS pos FROM {_RECORDS} WHERE len(recs) > 0)"""

SEEN_SET_SQL = f"""
SELECT DISTINCT neighborhood, record_hash FROM (
  SELECT nb AS neighborhood, unnest(CAST(seen AS VARCHAR[])) AS record_hash FROM {_RECORDS}
  WHERE form = 'OBJECT' AND seen IS NOT NULL
  UNION ALL
  SELECT nb, {hash_sql(_key('rec', 'כתובת'), _key('rec', 'תאריך עסקה'), _key('rec', 'מחיר'), _key('rec', 'גוש/חלקה/תת-חלקה'))}
  FROM (SELECT nb, unnest(recs) AS rec FROM {_RECORDS} WHERE form = 'ARRAY' AND len(recs) > 0)
) WHERE record_hash IS NOT NULL"""

SNAPSHOT_STORE_RECONCILE_SQL = f"""
WITH s AS ({SEEN_SET_SQL}),
t AS (SELECT DISTINCT neighborhood, coalesce(record_hash, {hash_sql()}) AS record_hash FROM deal_store),
b AS (SELECT coalesce(s.neighborhood, t.neighborhood) AS neighborhood, s.record_hash AS sh, t.record_hash AS th
      FROM s FULL OUTER JOIN t ON s.neighborhood = t.neighborhood AND s.record_hash = t.record_hash)
SELECT neighborhood, count(*) FILTER (WHERE th IS NULL) AS only_snapshot,
       count(*) FILTER (WHERE sh IS NULL) AS only_store, count(*) FILTER (WHERE sh IS NOT NULL AND th IS NOT NULL) AS both
FROM b GROUP BY neighborhood"""

# try() turns a JSON error into NULL; the planner may evaluate these before the usable filter.
_USABLE = f"""(SELECT file_name, name_ok, try(json_type(body)) AS form,
    CASE WHEN try(json_type(body)) = 'ARRAY' THEN try(CAST(body AS JSON[]))
         ELSE coalesce(try(CAST(json_extract(body, '$.data') AS JSON[])), []) END AS recs,
    CASE WHEN try(json_type(body)) = 'OBJECT' THEN try(json_extract(body, '$.seen_hashes')) END AS seen
  FROM (SELECT * FROM {_PARSED} WHERE usable))"""

SNAPSHOT_SCAN_SQL = f"""
SELECT file_name, CASE WHEN form = 'ARRAY' THEN 'list' ELSE 'object' END AS format, CAST(pos AS INTEGER) AS pos,
       json_transform(rec, '"MAP(VARCHAR, VARCHAR)"') AS record, len(recs) AS record_count,
       CAST(CASE WHEN form = 'OBJECT' AND seen IS NOT NULL THEN json_array_length(seen) END AS BIGINT) AS seen_count
FROM (SELECT *, unnest(recs) AS rec, unnest(range(0, len(recs))) AS pos FROM {_USABLE} WHERE len(recs) > 0)
UNION ALL
SELECT file_name, 'bad', NULL, NULL, NULL, NULL FROM {_PARSED} WHERE NOT usable"""

SNAPSHOT_HEALTH_SQL = f"""
SELECT file_name,
       CASE WHEN NOT name_ok THEN 'bad_name' WHEN form = 'ARRAY' THEN 'list'
            WHEN seen IS NULL THEN 'no_hashes' ELSE 'ok' END AS state,
       len(recs) AS records,
       len(recs) - len(list_distinct(list_transform(recs, lambda r: CAST(r AS VARCHAR)))) AS duplicate_records
FROM {_USABLE}
UNION ALL
SELECT file_name, CASE WHEN NOT name_ok THEN 'bad_name' ELSE 'unreadable' END, NULL, NULL
FROM {_PARSED} WHERE NOT usable"""
