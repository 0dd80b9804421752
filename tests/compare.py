"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["fire_detections", "tile_rows", "granule_rows", "granule_manifest", "granule_files",
          "granule_log", "country_shapes"]


def duck(base_dir: str, sql: str):
    """Run SQL in DuckDB over one view per table; returns (columns, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=9):
    if v is None:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<nan>"
        return f"{v:.{digits}g}" if abs(v) >= 1e-9 else "0"
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_norm(x, digits) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{_norm(x, digits)}" for k, x in v.items()) + "}"
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, bool):
        return str(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return str(v)


def rows_of(rows) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in rec) for rec in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r.asDict(recursive=True)[c] if hasattr(r[c], "asDict") else r[c] for c in df.columns)
            for r in df.collect()]


def diff(spark_df, base_dir: str, sql: str, limit: int = 5):
    """Return None when equal as multisets, else a short description."""
    s = spark_rows(spark_df)
    dcols, d = duck(base_dir, sql)
    cols = list(spark_df.columns)
    if dcols != cols:
        return f"columns differ: spark={cols} duckdb={dcols}"
    a, b = rows_of(s), rows_of(d)
    if a == b:
        return None
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_s = list((ca - cb).elements())[:limit]
    only_d = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only spark: {only_s}; only duckdb: {only_d}"
