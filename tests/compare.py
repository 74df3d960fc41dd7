"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("catch_ledger", "species_register", "catch_limits", "metric_weights", "sweep_weights", "sweep_lookup")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, decimal.Decimal, float)):
        number = float(value)
        if math.isnan(number):
            return None
        if math.isinf(number):
            return number
        return float(f"{number:.9g}")
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def close(a, b, rel: float = 1e-7) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return False


def diff(spark_rows, sql_rows, limit: int = 5) -> list[str]:
    """Differences between the two row sets (empty when they match)."""
    left, right = normalize(spark_rows), normalize(sql_rows)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)}, sql {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n      sql   {b}")
            if len(problems) >= limit:
                break
    return problems
