"""Comparing a Spark result with a DuckDB result as unordered rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ["arrivals", "label_lines", "city_temperatures", "city_demographics", "airport_codes"]

# DuckDB type names and the Spark type each must come back as.
DUCK_TO_SPARK = {"VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double",
                 "DATE": "date", "BOOLEAN": "boolean", "VARCHAR[]": "array<string>"}


def duck_result(sf_dir: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = [(n, DUCK_TO_SPARK.get(str(t), str(t))) for n, t in zip(rel.columns, rel.types)]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits}e}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def as_bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, sf_dir: str, sql: str, digits: int = 6) -> None:
    cols, expected = duck_result(sf_dir, sql)
    got_cols = [(f.name, f.dataType.simpleString()) for f in spark_df.schema.fields]
    assert got_cols == cols, f"columns differ:\n got {got_cols}\nwant {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    a, b = as_bag(got, digits), as_bag(expected, digits)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(f"rows differ ({len(got)} vs {len(expected)}):\n"
                             f" missing {missing}\n extra {extra}")
