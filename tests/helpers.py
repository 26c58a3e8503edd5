"""Comparison of query results as multisets of rounded rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "comments", "pagecounts", "access_log", "stations", "observations", "cities", "machine_sensors",
    "track_points", "phone_readings", "accel_readings", "searches", "colours",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm_value(v, digits=6):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm_value(x, digits) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns, digits=6):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(norm_value(None if (not isinstance(x, (list, tuple, np.ndarray)) and pd.isna(x)) else x, digits) for x in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, digits=6):
    spdf = spark_df.toPandas()
    cols = list(spdf.columns)
    assert cols == list(duck_pdf.columns), (cols, list(duck_pdf.columns))
    a = rows_of(spdf, cols, digits)
    b = rows_of(duck_pdf, cols, digits)
    assert len(a) == len(b), (len(a), len(b))
    mism = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mism, mism[:5]


def kalman_smooth_numpy(
    obs: np.ndarray,
    transition: np.ndarray,
    transition_cov: np.ndarray,
    observation_cov: np.ndarray,
    initial_mean: np.ndarray,
    initial_cov: np.ndarray,
) -> np.ndarray:
    """Smoothed state means (forward filter, then Rauch-Tung-Striebel backward pass).

    The observation matrix is the identity. The first observation updates the
    initial state directly, with no prediction step. Linear systems are solved
    rather than inverted.
    """
    n, d = obs.shape
    if n == 0:
        return np.empty((0, d))
    A, Q, R = transition, transition_cov, observation_cov
    eye = np.eye(d)
    x_f = np.empty((n, d))
    P_f = np.empty((n, d, d))
    x_p = np.empty((n, d))
    P_p = np.empty((n, d, d))
    x, P = initial_mean.astype(float), initial_cov.astype(float)
    for t in range(n):
        if t > 0:
            x = A @ x
            P = A @ P @ A.T + Q
        x_p[t], P_p[t] = x, P
        S = P + R
        K = np.linalg.solve(S, P).T  # P S^-1, with P and S symmetric
        x = x + K @ (obs[t] - x)
        IK = eye - K
        P = IK @ P @ IK.T + K @ R @ K.T
        x_f[t], P_f[t] = x, P
    x_s = np.empty((n, d))
    x_s[-1] = x_f[-1]
    P_s = P_f[-1]
    for t in range(n - 2, -1, -1):
        J = np.linalg.solve(P_p[t + 1], A @ P_f[t]).T
        x_s[t] = x_f[t] + J @ (x_s[t + 1] - x_p[t + 1])
        P_s = P_f[t] + J @ (P_s - P_p[t + 1]) @ J.T
    return x_s
