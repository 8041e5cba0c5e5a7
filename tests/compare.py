"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def assert_same(df, con, sql):
    cols, got = spark_rows(df)
    ecols, exp = duck_rows(con, sql)
    assert cols == ecols
    missing = list((exp - got).items())[:5]
    extra = list((got - exp).items())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra}"
