"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("comment_feed", "post_feed", "comment_messages", "communities", "stance_examples",
          "scored_comments", "count_batches")


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype(np.int64).item()
    return v


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(None if (not isinstance(x, (list, tuple, np.ndarray)) and pd.isna(x)) else x)
                          for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x) if not isinstance(x, tuple)
                                            else (False, "tuple", str(x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same(spark_df, duck_df: pd.DataFrame, name: str = ""):
    got = spark_rows(spark_df)
    assert list(got.columns) == list(duck_df.columns), (name, list(got.columns), list(duck_df.columns))
    a, b = normalise(got), normalise(duck_df)
    assert len(a) == len(b), f"{name}: {len(a)} rows from Spark, {len(b)} from the oracle"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{name}: {len(diffs)} rows differ, first: {diffs[:2]}"
