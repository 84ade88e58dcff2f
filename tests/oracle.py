"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ["optical_obs", "radar_obs", "survey_points", "survey_regions", "score_requests", "answer_template"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    cols = df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert cols == want_cols
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (int, float)):
                assert math.isclose(a, float(b), rel_tol=max(rel, 1e-6), abs_tol=max(abs_, 1e-6)), (g, w)
            else:
                assert str(a) == str(b), (g, w)
