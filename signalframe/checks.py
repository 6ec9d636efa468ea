"""Compare a DataFrame with the rows of a reference SQL statement run by DuckDB over the same tables.

Used by the test-suite: rows are compared as multisets after rounding doubles, so neither row order
nor last-bit floating differences matter.
"""

from __future__ import annotations

import math
import os
from collections import Counter

from pyspark.sql import DataFrame

STUDY_TABLES = ("walk_records", "motion_files", "profiles_v1", "ms_enrollment", "ms_profiles",
                "baseline_survey")


def duckdb_rows(sql: str, tables_dir: str, tables=STUDY_TABLES) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in tables:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalised(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(df: DataFrame, sql: str, tables_dir: str, digits: int = 6) -> tuple[bool, str]:
    cols, expected = duckdb_rows(sql, tables_dir)
    got = [tuple(r) for r in df.select(*cols).collect()]
    a, b = normalised(got, digits), normalised(expected, digits)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    missing = list((b - a).elements())[:5]
    extra = list((a - b).elements())[:5]
    return False, f"got {sum(a.values())} rows, expected {sum(b.values())}; missing {missing}; extra {extra}"
