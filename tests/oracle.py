"""Helpers comparing a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "tidewater" / "plans" / "sql"


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, tables_dir: str, name: str) -> int:
    cols, expected = duck_rows(tables_dir, sql_for(name))
    got_cols, got = spark_rows(spark_df)
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    want = Counter(tuple(norm(v) for v in r) for r in expected)
    have = Counter(tuple(norm(v) for v in r) for r in got)
    missing = want - have
    extra = have - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return len(got)
