"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("occurrence_raw", "occurrence_geojson", "occurrence_store", "municipality")


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


def _flat(v):
    if isinstance(v, tuple):
        for x in v:
            yield from _flat(x)
    else:
        yield v


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    """Equal multisets of rows, floats compared with a small tolerance."""
    if len(a) != len(b):
        return False
    if Counter(a) == Counter(b):
        return True

    def key(r):
        return tuple("" if isinstance(x, float) else repr(x) for x in _flat(r))
    for ra, rb in zip(sorted(a, key=key), sorted(b, key=key)):
        for x, y in zip(_flat(ra), _flat(rb)):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]
