"""Helpers shared by the tests: data folders, DuckDB oracles, frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from flowcast.sources.tables import TABLE_NAMES

PACKAGE_DIR = Path(__file__).resolve().parent.parent / "flowcast"


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return Path(os.environ["TEST_DATA_DIR"])


def tables_dir(name: str) -> str:
    return str(data_root() / name)


def read_sql(relative: str) -> str:
    """Read an oracle query stored beside the code it checks."""
    return (PACKAGE_DIR / relative).read_text()


def duckdb_query(sql: str, folder: str) -> pd.DataFrame:
    """Run SQL in DuckDB over the tables of ``folder``, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise_column(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        out = pd.to_datetime(s)
        if out.dt.tz is None:
            out = out.dt.tz_localize("UTC")
        return out.dt.tz_convert("UTC")
    non_null = s.dropna()
    if len(non_null) and isinstance(non_null.iloc[0], (dt.date, dt.datetime)):
        out = pd.to_datetime(s)
        if getattr(out.dt, "tz", None) is None:
            out = out.dt.tz_localize("UTC")
        return out.dt.tz_convert("UTC")
    if len(non_null) and isinstance(non_null.iloc[0], (list, tuple, np.ndarray)):
        return s.map(lambda v: None if v is None else tuple(v))
    return s


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({c: _normalise_column(df[c]) for c in df.columns})


def assert_frames_match(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    key: list[str],
    rel: float = 1e-9,
    abs_tol: float = 1e-9,
) -> None:
    """Equal as keyed sets of rows; floats within tolerance, NaN equal to NaN."""
    assert sorted(actual.columns) == sorted(expected.columns), (
        list(actual.columns),
        list(expected.columns),
    )
    a = normalise(actual)[list(expected.columns)]
    e = normalise(expected)
    assert len(a) == len(e), f"{len(a)} rows against {len(e)} expected"
    assert not a.duplicated(key).any(), "key repeated in result"
    a = a.sort_values(key, kind="mergesort").reset_index(drop=True)
    e = e.sort_values(key, kind="mergesort").reset_index(drop=True)
    for c in e.columns:
        av, ev = a[c], e[c]
        if pd.api.types.is_float_dtype(ev) or pd.api.types.is_float_dtype(av):
            x = pd.to_numeric(av, errors="coerce").to_numpy(dtype=float)
            y = pd.to_numeric(ev, errors="coerce").to_numpy(dtype=float)
            same = np.isclose(x, y, rtol=rel, atol=abs_tol, equal_nan=True)
            bad = np.where(~same)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, first {a.iloc[bad[0]].to_dict()} vs {e.iloc[bad[0]].to_dict()}"
        else:
            for i, (x, y) in enumerate(zip(av.tolist(), ev.tolist())):
                if _is_null(x) and _is_null(y):
                    continue
                assert x == y, f"column {c} row {i}: {x!r} != {y!r}; row {a.iloc[i].to_dict()}"


def _is_null(v) -> bool:
    if v is None or v is pd.NaT:
        return True
    if isinstance(v, float) and math.isnan(v):
        return True
    try:
        return bool(pd.isna(v)) if not isinstance(v, (tuple, list)) else False
    except (TypeError, ValueError):
        return False


UTC = dt.timezone.utc
MEMBER_COLUMNS = [f"ensemble_{m:02d}_m3s" for m in range(1, 53)]
ENSEMBLE_SCHEMA = (
    "reach_id bigint, issue_date date, valid_time timestamp, landed_at timestamp, "
    + ", ".join(f"{c} double" for c in MEMBER_COLUMNS)
)
STATS_SCHEMA = (
    "reach_id bigint, issue_date date, valid_time timestamp, landed_at timestamp, "
    "flow_max_m3s double, flow_75p_m3s double, flow_avg_m3s double, flow_25p_m3s double, "
    "flow_min_m3s double, high_res_m3s double"
)


def ts(day: dt.date, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC) + dt.timedelta(
        hours=hour, minutes=minute
    )


def ensemble_frame(spark, rows):
    """Wide ensemble rows from dicts: reach_id, issue_date, valid_time, landed_at, members.

    ``members`` maps member number to flow; members not given are null, except
    that ``fill`` (if given) sets every member 1-51 not listed.
    """
    out = []
    for r in rows:
        values = {m: r.get("fill") for m in range(1, 52)}
        values[52] = None
        values.update(r.get("members", {}))
        out.append(
            (
                r.get("reach_id", 1),
                r.get("issue_date", dt.date(2026, 4, 1)),
                r["valid_time"],
                r.get("landed_at", ts(dt.date(2026, 4, 1), 9)),
                *[None if values[m] is None else float(values[m]) for m in range(1, 53)],
            )
        )
    return spark.createDataFrame(out, ENSEMBLE_SCHEMA)


def stats_frame(spark, rows):
    """Statistics rows from dicts with valid_time and any of max, p75, avg, p25, min, high_res."""
    out = []
    for r in rows:
        out.append(
            (
                r.get("reach_id", 1),
                r.get("issue_date", dt.date(2026, 4, 1)),
                r["valid_time"],
                r.get("landed_at", ts(dt.date(2026, 4, 1), 9)),
                *[
                    None if r.get(k) is None else float(r[k])
                    for k in ("max", "p75", "avg", "p25", "min", "high_res")
                ],
            )
        )
    return spark.createDataFrame(out, STATS_SCHEMA)
