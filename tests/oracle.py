"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ["suppliers", "contracts", "purchase_orders", "shipments", "inventory"]


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v + 0.0, places)
    return v


def canonical(rows, places: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, sql: str, data_dir: str, places: int = 9) -> None:
    got = canonical([tuple(r) for r in spark_rows], places)
    want = canonical(duckdb_rows(sql, data_dir), places)
    if got != want:
        extra = [r for r in got if r not in set(want)][:5]
        missing = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only in Spark: {extra}; "
                             f"only in SQL: {missing}")
