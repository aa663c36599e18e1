"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("heart_exams", "feature_catalog", "search_configs", "fold_results", "predictions",
          "network_params", "orders", "customer")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, rel=1e-9, abs_=1e-9, ordered=False):
    assert list(spark_pdf.columns) == list(ref_pdf.columns), (list(spark_pdf.columns), list(ref_pdf.columns))
    a, b = rows_of(spark_pdf), rows_of(ref_pdf)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        for j, (x, y) in enumerate(zip(ra, rb)):
            if x is None or y is None:
                assert x is None and y is None, f"row {i} col {spark_pdf.columns[j]}: {x!r} vs {y!r}\n{ra}\n{rb}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), \
                    f"row {i} col {spark_pdf.columns[j]}: {x!r} vs {y!r}\n{ra}\n{rb}"
            else:
                assert str(x) == str(y), f"row {i} col {spark_pdf.columns[j]}: {x!r} vs {y!r}\n{ra}\n{rb}"
