"""Sketch-based jobs stay within their stated rank error."""

import pytest
from lifeboat.plans import manifest as M
from tests.oracle import duck


def _positions(con, relation, column, value):
    lt, le = con.sql(f"SELECT count(*) FILTER (WHERE v < {value!r}), count(*) FILTER (WHERE v <= {value!r}) "
                     f"FROM (SELECT CAST({column} AS DOUBLE) AS v FROM {relation}) WHERE v IS NOT NULL AND NOT isnan(v)"
                     ).fetchall()[0]
    return lt + 1, le


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_median_within_rank_error(spark, data_root, which):
    import os
    d = os.path.join(data_root, which)
    con = duck(d)
    for r in M.impute_median_approx(spark, d).collect():
        n = con.sql(f"SELECT count(*) FROM manifest WHERE {r.column} IS NOT NULL AND NOT isnan({r.column})").fetchall()[0][0]
        assert r.n_present == n
        first, last = _positions(con, "manifest", r.column, r.fill_value)
        slack = 0.001 * n + 1
        assert first <= last and first - slack <= n / 2 <= last + slack
