"""Helpers that compare a job's result with a DuckDB statement."""

import os

import duckdb
import pandas as pd

from candlekit import sql as oracle
from candlekit.tables import SCHEMAS


def duckdb_frame(data_dir: str, statement: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(statement).df()


def normalise(df: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        first = out[c].dropna().head(1).tolist()
        if first and type(first[0]).__name__ == "date":
            out[c] = pd.to_datetime(out[c])
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out.sort_values(key).reset_index(drop=True)


def assert_same(spark_df, data_dir: str, name: str, key: list[str], tolerance: float = 0.0) -> int:
    """``tolerance`` is the relative error allowed where sums depend on their order."""
    got = normalise(spark_df.toPandas(), key)
    want = normalise(duckdb_frame(data_dir, oracle.load(name)), key)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            same = (a == b) | (a.isna() & b.isna()) | ((a - b).abs() <= tolerance * b.abs())
            assert same.all(), (c, got[~same].head(), want[~same].head())
        else:
            same = (a.astype(object).where(a.notna(), None) == b.astype(object).where(b.notna(), None)) | (a.isna() & b.isna())
            assert same.all(), (c, got[~same].head(), want[~same].head())
    return len(got)
