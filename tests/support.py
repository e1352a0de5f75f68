"""Helpers shared by the tests: DuckDB views over a table folder and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("exchange_rates", "gold_prices", "share_index", "inflation", "interest_rates",
          "markets", "fx_responses", "gold_responses", "gold_csv_lines", "index_responses",
          "indicator_responses")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``odd`` ...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(directory, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)):
            out.append((1, round(float(v), 4)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def compare(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-9,
            max_report: int = 5) -> list[str]:
    """Differences between a Spark result and DuckDB SQL; empty when they agree."""
    expected = con.execute(sql)
    exp_cols = [d[0] for d in expected.description]
    exp_rows = [tuple(_norm(v) for v in r) for r in expected.fetchall()]
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in got_cols] != [c.lower() for c in exp_cols]:
        return [f"columns differ: spark {got_cols} vs sql {exp_cols}"]
    got_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    if len(got_rows) != len(exp_rows):
        problems.append(f"row count spark {len(got_rows)} vs sql {len(exp_rows)}")
    if not ordered:
        got_rows = sorted(got_rows, key=_sort_key)
        exp_rows = sorted(exp_rows, key=_sort_key)
    for g, e in zip(got_rows, exp_rows):
        if not all(_close(a, b, rel) for a, b in zip(g, e)):
            problems.append(f"spark {g} vs sql {e}")
            if len(problems) >= max_report:
                break
    return problems
