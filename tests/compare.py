"""Compare a Spark result with an expected-result DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("log_events", "peer_lines", "peer_runs", "peer_hosts", "peer_conf_lines", "peer_conf_snapshots", "mirror_lines")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 9))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return (3, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "isoformat"):
        return (4, v.isoformat())
    if isinstance(v, bool):
        return (5, int(v))
    if isinstance(v, int):
        return (6, v)
    return (7, str(v))


def rows_of_spark(df) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    cols = rel.columns
    missing = [c for c in columns if c not in cols]
    assert not missing, f"expected-result SQL lacks columns {missing}"
    data = rel.fetchall()
    idx = [cols.index(c) for c in columns]
    return sorted(tuple(_norm(r[i]) for i in idx) for r in data)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets; else a short description of the first differences."""
    a = rows_of_spark(spark_df)
    b = rows_of_duck(con, sql, spark_df.columns)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark={len(a)} rows, expected={len(b)} rows\nonly spark: {only_a}\nonly expected: {only_b}"
