"""Each job over captured rows, panels and pages equals its DuckDB SQL."""

import pytest

from dealtrail.plans import captures, captures_sql, walk
from tests.conftest import duck


def test_approx_distinct_properties_within_five_percent(spark, tables):
    sql = f"""SELECT neighborhood, count(DISTINCT ({captures_sql.cell_sql('cells', 1)}, {captures_sql.cell_sql('cells', 5)})),
              count(*) FROM row_captures WHERE row_idx >= 1 AND cells IS NOT NULL GROUP BY neighborhood"""
    exact = {nb: (p, n) for nb, p, n in duck(tables).execute(sql).fetchall()}
    got = captures.approx_distinct_properties_job(spark, tables).collect()
    assert {r.neighborhood for r in got} == set(exact)
    for r in got:
        p, n = exact[r.neighborhood]
        assert r.listings == n
        assert abs(r.properties - p) <= 0.05 * p
