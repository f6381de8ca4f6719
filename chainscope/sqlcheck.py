"""Compare a job's DataFrame with an independent DuckDB statement.

DuckDB runs in-process over the same Parquet files, registered as views under
the table names, so the SQL beside each job can be checked row for row.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame

from chainscope.sources.tables import LEDGER_TABLES, table_path


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    try:
        for name in LEDGER_TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalised(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(df: DataFrame, tables_dir: str, sql: str, digits: int = 9) -> list[str]:
    """Differences between a job's rows and the SQL's rows, as a multiset."""
    problems = []
    cols, expected = duckdb_rows(tables_dir, sql)
    if list(df.columns) != cols:
        problems.append(f"columns {df.columns} != {cols}")
    got = normalised([tuple(r) for r in df.collect()], digits)
    want = normalised(expected, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        problems.append(f"rows {sum(got.values())} vs {sum(want.values())}; "
                        f"unexpected {extra}; missing {missing}")
    return problems
