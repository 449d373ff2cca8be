"""Compare Spark results with SQL run on an embedded engine, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("card_manifests", "bulk_cards", "commanders", "commander_list_entries", "api_calls",
          "crawl_history")


def run_sql(sql: str, data_dir: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.to_arrow_table().to_pylist()


def canon(v, digits: int = 6):
    """A hashable, engine-neutral form of one value."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        r = round(float(v), digits)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return canon(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return v.tz_convert("UTC").isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((canon(k), canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = [canon(x) for x in v]
        if items and all(isinstance(x, tuple) and len(x) == 2 for x in items) \
                and isinstance(v, list) and _looks_like_map(v):
            return tuple(sorted(items))
        return tuple(items)
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


def _looks_like_map(v) -> bool:
    return all(isinstance(x, tuple) for x in v)


def rows_of(rows: list[dict], columns: list[str]) -> Counter:
    return Counter(tuple(canon(r[c]) for c in columns) for r in rows)


def spark_rows(spark_df) -> tuple[list[str], list[dict]]:
    return spark_df.columns, spark_df.toArrow().to_pylist()


def assert_same(spark_df, sql: str, data_dir: str, columns: list[str] | None = None):
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows.

    Returns the Spark rows (as dicts, in result order).
    """
    got_cols, got = spark_rows(spark_df)
    want_cols, want = run_sql(sql, data_dir)
    assert list(want_cols) == list(got_cols), (want_cols, got_cols)
    columns = columns or list(got_cols)
    g, w = rows_of(got, columns), rows_of(want, columns)
    if g != w:
        extra = [str(x)[:600] for x in list((g - w).items())[:4]]
        missing = [str(x)[:600] for x in list((w - g).items())[:4]]
        raise AssertionError(f"{sum(g.values())} rows vs {sum(w.values())} expected\n"
                             f"unexpected: {extra}\nmissing: {missing}")
    return got
