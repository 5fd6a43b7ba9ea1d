"""Result comparison helpers for tests: Spark rows against DuckDB rows, order-insensitive."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("incidents", "incident_feed", "incident_csv_lines", "offense_codes", "beats", "community_areas")


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, round(v, 9))
    if isinstance(v, int):
        return (3, float(v))
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (5, v.isoformat())
    return (6, str(v))


def normalize(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list]:
    return df.columns, [tuple(r) for r in df.collect()]
