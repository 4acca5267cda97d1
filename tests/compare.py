"""Helpers that compare a Spark result with an independent DuckDB query."""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "qualitas" / "plans" / "sql"


def data_root(scale: str) -> str:
    """Folder of one scale factor under TEST_DATA_DIR (no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def same_rows(left: list[tuple], right: list[tuple], digits: int = 6) -> tuple[bool, str]:
    """Multiset equality with floats rounded; returns (ok, first differences)."""
    a = Counter(tuple(_norm(v, digits) for v in row) for row in left)
    b = Counter(tuple(_norm(v, digits) for v in row) for row in right)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"{len(left)} vs {len(right)} rows; only left {only_a}; only right {only_b}"


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
