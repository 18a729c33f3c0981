"""Comparing a Spark result with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from feira.sources.schemas import RAW_SCHEMAS

RAW_TABLES = [*RAW_SCHEMAS, "order_changes"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every raw table of ``base_dir`` as a view."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except Exception:
            return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the SQL result as a multiset (or list) of rows."""
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) q LIMIT 0").description]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    if ordered:
        assert got == want
        return
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())[:5]
    extra = list((cg - cw).elements())[:5]
    assert cg == cw, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
