"""Helpers to compare a Spark result with the DuckDB statement of what it should be."""

import datetime as dt

import duckdb
import pandas as pd


def duckdb_frame(sql: str, base: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64").astype(object).where(s.notna(), None)
        else:
            s = s.map(lambda v: pd.Timestamp(v) if isinstance(v, dt.date) and not isinstance(v, dt.datetime) else v)
            if len(s) and all(isinstance(v, pd.Timestamp) or v is None for v in s):
                s = pd.to_datetime(s).astype("datetime64[us]")
                out[c] = s
                continue
            out[c] = s.astype(object).where(s.notna(), None)
    out = out.astype(object).where(out.notna(), None)
    key = out.map(lambda v: (0, "") if v is None else (1, repr(v)))
    order = sorted(range(len(out)), key=lambda i: tuple(key.iloc[i]))
    return out.iloc[order].reset_index(drop=True)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = _normalise(got), _normalise(expected)
    diff = [(i, list(a.iloc[i]), list(b.iloc[i])) for i in range(len(a)) if list(a.iloc[i]) != list(b.iloc[i])]
    assert not diff, diff[:5]
