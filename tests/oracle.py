"""Compare Spark job results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["ratings", "movies", "rating_lines", "movie_lines", "rating_events", "rec_requests"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v + 0.0, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, sql: str, folder: str, rel: float = 1e-9):
    cols, expected = duck_rows(sql, folder)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g, e = normalise(got), normalise(expected)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
