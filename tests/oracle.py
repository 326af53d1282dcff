"""Compare a Spark DataFrame with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["physicians", "procedure_codes", "provider_procedures", "provider_drugs"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64")
        elif pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].round(6)
        elif pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype(object)
    return out


def _same(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def frames_match(spark_df, sql: str, con: duckdb.DuckDBPyConnection) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows (floats to ~6 places)."""
    left = spark_df.toPandas()
    right = con.execute(sql).fetchdf()
    if list(left.columns) != list(right.columns):
        return False, f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    ln, rn = _normalise(left), _normalise(right)
    keys = list(ln.columns)
    ln = ln.sort_values(keys, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
    rn = rn.sort_values(keys, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
    for i in range(len(ln)):
        for c in keys:
            if not _same(ln.at[i, c], rn.at[i, c]):
                return False, f"row {i} column {c}: {ln.iloc[i].to_dict()} vs {rn.iloc[i].to_dict()}"
    return True, "ok"
