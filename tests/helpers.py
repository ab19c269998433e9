"""Comparing results with reference SQL run in DuckDB, and landing tables as streams."""

from __future__ import annotations

import glob
import math
import os

import duckdb
from pyspark.sql import functions as F


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else x) for x in row)


def normalized_rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_rows, duck_rows, columns, tol=1e-6, abs_tol=None):
    abs_tol = tol if abs_tol is None else abs_tol
    a = normalized_rows(spark_rows)
    b = normalized_rows(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    bad = []
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=tol, abs_tol=abs_tol):
                    bad.append((c, ra, rb))
                    break
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                if not math.isclose(float(x), float(y), rel_tol=tol, abs_tol=abs_tol):
                    bad.append((c, ra, rb))
                    break
            elif x != y:
                bad.append((c, ra, rb))
                break
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def rows_of(df):
    return normalized_rows([tuple(r) for r in df.collect()])


def split_into_files(spark, df, folder, parts=3):
    """Land a table as ``parts`` files in shuffled order, one per micro-batch."""
    for i in range(parts):
        chunk = df.filter(F.pmod(F.xxhash64("seq"), F.lit(parts)) == i).orderBy(F.rand(i))
        chunk.coalesce(1).write.mode("append").parquet(folder)
