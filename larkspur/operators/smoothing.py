"""Smoothing of many time series at once: LOWESS and Kalman smoothing.

Both smoothers are sequential within one series and independent across
series, so the series key partitions the work: ``groupBy(key).applyInPandas``
hands each series to one NumPy call, and series are spread over all tasks.
Neither needs a whole long series in one task: long series are cut into
chunks that are fitted in parallel and give the same values as fitting the
series whole (see ``lowess_by_series`` and ``kalman_by_series``).
``lowess_anchor`` is a cheaper approximate LOWESS that uses Spark aggregates
only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# ---------------------------------------------------------------- LOWESS


def _neighbour_windows(xs: np.ndarray, k: int) -> np.ndarray:
    """Start index of the k nearest points of every point of sorted ``xs``."""
    # The window moves right while the next point is closer than its first one:
    # a binary search for all points at once.
    low, high = np.zeros(len(xs), dtype=np.int64), np.full(len(xs), len(xs) - k)
    while (still := np.flatnonzero(low < high)).size:
        middle = (low[still] + high[still]) // 2
        closer = xs[middle + k] - xs[still] < xs[still] - xs[middle]
        low[still] = np.where(closer, middle + 1, low[still])
        high[still] = np.where(closer, high[still], middle)
    return low


def _local_linear(xs, ys, left, k, robust, rows=None):
    """Weighted local line at each of ``rows`` (default: every point) over its window of k points."""
    wanted = np.arange(len(xs)) if rows is None else np.asarray(rows)
    n = len(wanted)
    out = np.empty(n)
    steps = np.arange(k)
    # Each block holds block x k window values; keep that near 8 million.
    block = max(1, min(4096, 8_000_000 // max(k, 1)))
    for start in range(0, n, block):
        stop = min(n, start + block)
        rows = wanted[start:stop]
        idx = left[rows, None] + steps[None, :]
        dx = xs[idx] - xs[rows, None]
        dist = np.abs(dx)
        h = dist.max(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            u = np.where(h > 0, dist / h, 0.0)
        w = np.clip(1.0 - u**3, 0.0, None) ** 3
        w = w * robust[idx]
        yy = ys[idx]
        sw = w.sum(axis=1)
        swx = (w * dx).sum(axis=1)
        swy = (w * yy).sum(axis=1)
        swxx = (w * dx * dx).sum(axis=1)
        swxy = (w * dx * yy).sum(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_x = swx / sw
            mean_y = swy / sw
            var_x = swxx / sw - mean_x**2
            cov_xy = swxy / sw - mean_x * mean_y
            scale = np.maximum(h[:, 0] ** 2, 1e-300)
            flat = ~(var_x > 1e-12 * scale)
            slope = np.where(flat, 0.0, cov_xy / np.where(flat, 1.0, var_x))
            fit = mean_y - slope * mean_x
        out[start:stop] = np.where(sw > 0, fit, ys[rows])
    return out


def lowess_numpy(x: np.ndarray, y: np.ndarray, frac: float, iterations: int = 3) -> np.ndarray:
    """LOWESS fitted values at every x (Cleveland 1979), in the input's order.

    Each fit uses the floor(frac * n) nearest points (at least 2), tricube
    distance weights within the largest of their distances, and a weighted
    straight line; each of the ``iterations`` robustness passes multiplies
    the weights by bisquare weights of the residuals over six median
    absolute residuals.
    """
    n = len(x)
    if n == 0:
        return np.empty(0)
    if n == 1:
        return y.astype(float).copy()
    order = np.argsort(x, kind="mergesort")
    xs = x[order].astype(np.float64)
    ys = y[order].astype(np.float64)
    k = min(n, max(int(np.floor(frac * n)), 2))
    left = _neighbour_windows(xs, k)
    robust = np.ones(n)
    fit = _local_linear(xs, ys, left, k, robust)
    for _ in range(iterations):
        resid = ys - fit
        m = np.median(np.abs(resid))
        if m > 0:
            u = np.minimum(1.0, np.abs(resid) / (6.0 * m))
            robust = (1.0 - u**2) ** 2
        else:
            robust = np.where(resid == 0, 1.0, 0.0)
        fit = _local_linear(xs, ys, left, k, robust)
    out = np.empty(n)
    out[order] = fit
    return out


# ---------------------------------------------------------------- Kalman


# Covariances count as settled once a step changes them by less than this share.
SETTLED = 1e-14
# Powers of a step below this size no longer reach a result.
FORGOTTEN = 1e-20


def _recurrence(step: np.ndarray, before: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """x_t = step x_(t-1) + terms_t for all t at once, from ``before``.

    Each pass adds what lies twice as far back, until the step's power has
    faded, so a long series takes a few passes over whole arrays.
    """
    found = terms.copy()
    found[:1] += step @ before
    power, reach = step, 1
    while reach < len(found) and np.abs(power).max() > FORGOTTEN:
        found[reach:] = found[reach:] + found[:-reach] @ power.T
        power, reach = power @ power, 2 * reach
    return found


class KalmanModel:
    """Forward filter and backward pass of one model, for any number of series.

    The observation matrix is the identity, and a series' first observation is
    its initial mean. Gains depend on the model and the place in the series,
    never on the observations, and settle after some steps. They are computed
    once, up to there; settled gains are applied to whole arrays.
    """

    def __init__(self, transition, transition_cov, observation_cov, initial_cov) -> None:
        self.A, self.Q, self.R = (np.asarray(m, dtype=float) for m in (transition, transition_cov, observation_cov))
        self.covariance = np.asarray(initial_cov, dtype=float)
        self.forward: list[np.ndarray] = []
        self.backward: list[np.ndarray] = []
        self.settled = False

    def _extend(self, steps: int) -> int:
        """Compute gains up to ``steps`` or until they settle; how many there are."""
        eye = np.eye(len(self.A))
        while len(self.forward) < steps and not self.settled:
            before = self.covariance
            expected = self.A @ before @ self.A.T + self.Q if self.forward else before
            gain = np.linalg.solve(expected + self.R, expected).T  # the matrices are symmetric
            rest = eye - gain
            filtered = rest @ expected @ rest.T + gain @ self.R @ gain.T
            moved = self.A @ filtered
            self.forward.append(gain)
            self.backward.append(np.linalg.solve(moved @ self.A.T + self.Q, moved).T)
            self.settled = len(self.forward) > 1 and np.abs(filtered - before).max() <= SETTLED * np.abs(filtered).max()
            self.covariance = filtered
        return len(self.forward)

    def smooth(self, obs: np.ndarray, start: int = 0, before=None, behind=None) -> tuple[np.ndarray, np.ndarray]:
        """Filtered and smoothed states of consecutive observations.

        For a part of a series, ``start`` is its place there, ``before`` the
        filtered state ahead of it (None at the start) and ``behind`` the
        smoothed state after it (None at the end).
        """
        n, d = obs.shape
        if n == 0:
            return np.empty((0, d)), np.empty((0, d))
        eye, known = np.eye(d), self._extend(start + n)
        # Rows from here on have the last gains.
        even = min(n, max(known - 1 - start, 0)) if self.settled else n
        filtered = np.empty((n, d))
        state = obs[0] if before is None else before
        for t in range(even):
            state = self.A @ state if t or before is not None else state
            state = state + self.forward[start + t] @ (obs[t] - state)
            filtered[t] = state
        if even < n:
            if even == 0 and before is None:
                filtered[0], even = obs[0], 1
                state = obs[0]
            gain = self.forward[-1]
            filtered[even:] = _recurrence((eye - gain) @ self.A, state, obs[even:] @ gain.T)

        smoothed = filtered.copy()
        last = n if behind is not None else n - 1
        state = filtered[-1] if behind is None else np.asarray(behind, dtype=float)
        if even < last:
            gain = self.backward[-1]
            terms = filtered[even:last] @ (eye - gain @ self.A).T
            smoothed[even:last] = _recurrence(gain, state, terms[::-1])[::-1]
            state = smoothed[even]
        for t in range(min(even, last) - 1, -1, -1):
            state = filtered[t] + self.backward[start + t] @ (state - self.A @ filtered[t])
            smoothed[t] = state
        return filtered, smoothed

    def boundary_maps(self, obs: np.ndarray, start: int, last: bool) -> tuple[np.ndarray, ...]:
        """How a part of a series passes on the states at its ends.

        With ``x`` the filtered state ahead of it and ``y`` the smoothed state
        after it, its last filtered state is M x + c and its first smoothed
        state B y + D x + b. Both are linear, so each column comes from
        smoothing zeros with a unit vector at one end. Returns M, c, B, D, b.
        """
        d = len(self.A)
        none, zeros = np.zeros(d), np.zeros_like(obs, dtype=float)

        def ends(rows: np.ndarray, before: np.ndarray, behind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            filtered, smoothed = self.smooth(rows, start, before if start else None, None if last else behind)
            return filtered[-1], smoothed[0]

        c, b = ends(obs, none, none)
        ahead = [ends(zeros, unit, none) for unit in np.eye(d)]
        after = [ends(zeros, none, unit)[1] for unit in np.eye(d)]
        return np.stack([m for m, _ in ahead], 1), c, np.stack(after, 1), np.stack([x for _, x in ahead], 1), b


# ---------------------------------------------------------------- Spark wrappers


# Rows per chunk when a series is longer than that (at least the window size
# k); each task fits one chunk plus k - 1 neighbouring rows on each side.
DEFAULT_LOWESS_CHUNK_ROWS = 500_000


def lowess_by_series(
    df: DataFrame,
    key: str,
    x: str,
    y: str,
    frac: float,
    iterations: int = 3,
    out: str = "smoothed",
    chunk_rows: int = DEFAULT_LOWESS_CHUNK_ROWS,
    longest: int | None = None,
) -> DataFrame:
    """LOWESS of ``y`` against numeric ``x`` within every ``key``; one output row per input row.

    Series of at most ``chunk_rows`` rows (counted first) are fitted whole,
    one per task. Longer ones are fitted exactly in chunks: every point's
    k nearest neighbours are k consecutive points in x order, so a chunk
    padded with k - 1 rows on each side gives its own points the same fits
    as the whole series. Each robustness pass needs only the series' median
    absolute residual, an exact aggregate, so a pass is one shuffle of the
    padded chunks. Rows of long series need non-null ``x`` and ``y``.
    ``longest`` is a known bound on any series' rows; without it they are
    counted.
    """
    cols = df.columns
    schema = df.select(*cols, F.lit(0.0).alias(out)).schema

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        xs = pdf[x].to_numpy(dtype=np.float64)
        ys = pdf[y].to_numpy(dtype=np.float64)
        pdf[out] = lowess_numpy(xs, ys, frac, iterations)
        return pdf

    lengths = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    if longest is None:
        longest = lengths.agg(F.max("_n")).first()[0] or 0
    if longest <= chunk_rows:
        return df.groupBy(key).applyInPandas(fit, schema)
    long_series = lengths.where(F.col("_n") > chunk_rows).checkpoint(eager=True)
    short = df.join(long_series, on=key, how="left_anti").groupBy(key).applyInPandas(fit, schema)
    rows = df.join(long_series.select(key), on=key, how="left_semi")
    return short.unionByName(_lowess_chunked(rows, key, x, y, frac, iterations, out, chunk_rows))


def _lowess_chunked(
    rows: DataFrame, key: str, x: str, y: str, frac: float, iterations: int, out: str, chunk_rows: int
) -> DataFrame:
    """Exact LOWESS of long series, fitted in padded chunks (see ``lowess_by_series``)."""
    from larkspur.operators.aggregates import EXACT_PERCENTILE_GROUP_LIMIT, quantiles_by_position
    from larkspur.operators.ranking import ordered_positions

    cols = rows.columns
    key_type = rows.schema[key].dataType.simpleString()
    base = rows.withColumn("_x", F.col(x).cast("double")).withColumn("_y", F.col(y).cast("double"))
    base = ordered_positions(base, [F.col("_x")], key=key, name="_pos")
    sizes = base.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    k_expr = F.least(F.col("_n"), F.greatest(F.floor(F.col("_n") * F.lit(float(frac))), F.lit(2))).cast("long")
    sizes = sizes.select(key, "_n", k_expr.alias("_k")).withColumn(
        "_size", F.greatest(F.col("_k"), F.lit(int(chunk_rows))).cast("long")
    )
    base = base.join(sizes, on=key).checkpoint(eager=True)
    largest = sizes.agg(F.max("_n")).first()[0] or 0

    c = F.floor(F.col("_pos") / F.col("_size")).cast("long")
    start = c * F.col("_size")
    # Padded chunks: a row also serves the previous chunk when it lies within
    # k - 1 rows after this chunk's start, and the next one when within k - 1
    # rows before the next chunk's start.
    targets = F.filter(
        F.array(
            c,
            F.when((c > 0) & (F.col("_pos") - start <= F.col("_k") - 2), c - 1),
            F.when(
                (F.col("_pos") >= start + F.col("_size") - F.col("_k") + 1) & (start + F.col("_size") < F.col("_n")),
                c + 1,
            ),
        ),
        lambda t: t.isNotNull(),
    )
    slim = ["_pos", "_x", "_y", "_k", "_size", "_n"]

    def fit_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pos", kind="mergesort").reset_index(drop=True)
        xs = pdf["_x"].to_numpy(dtype=np.float64)
        ys = pdf["_y"].to_numpy(dtype=np.float64)
        w = pdf["_w"].to_numpy(dtype=np.float64)
        k, size, chunk = int(pdf["_k"].iloc[0]), int(pdf["_size"].iloc[0]), int(pdf["_chunk"].iloc[0])
        pos = pdf["_pos"].to_numpy()
        own = np.flatnonzero((pos >= chunk * size) & (pos < (chunk + 1) * size))
        left = _neighbour_windows(xs, k)
        fitted = _local_linear(xs, ys, left, k, w, own)
        return pd.DataFrame({key: pdf[key].iloc[own].to_numpy(), "_pos": pos[own], "_fit": fitted})

    fit_schema = f"`{key}` {key_type}, _pos long, _fit double"
    state = base.select(key, *slim, F.lit(1.0).alias("_w"))
    fits = None
    for it in range(iterations + 1):
        padded = state.select(key, *slim, "_w", F.explode(targets).alias("_chunk"))
        fits = padded.groupBy(key, "_chunk").applyInPandas(fit_chunk, fit_schema).checkpoint(eager=True)
        if it == iterations:
            break
        resid = base.select(key, "_pos", *slim[1:]).join(fits, on=[key, "_pos"]).withColumn(
            "_r", F.abs(F.col("_y") - F.col("_fit"))
        )
        if largest <= EXACT_PERCENTILE_GROUP_LIMIT:
            medians = resid.groupBy(key).agg(F.percentile("_r", 0.5).alias("_med"))
        else:
            medians = quantiles_by_position(resid, [key], "_r", {"_med": 0.5})
        u = F.least(F.lit(1.0), F.col("_r") / (F.lit(6.0) * F.col("_med")))
        weight = F.when(F.col("_med") > 0, F.pow(1.0 - u * u, 2)).otherwise(
            F.when(F.col("_r") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
        )
        state = resid.join(medians, on=key).select(key, *slim, weight.alias("_w")).checkpoint(eager=True)
    return base.join(fits, on=[key, "_pos"]).select(*cols, F.col("_fit").alias(out))


# Rows per chunk when a series is longer than that: each chunk is one task of
# the chunked smoother, holding a few arrays of this many small matrices.
DEFAULT_CHUNK_ROWS = 250_000


def kalman_by_series(
    df: DataFrame,
    key: str,
    order: str,
    state_cols: list[str],
    transition,
    transition_std,
    observation_std,
    initial_cov="identity",
    suffix: str = "_s",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    longest: int | None = None,
) -> DataFrame:
    """Kalman-smoothed state of ``state_cols`` within every ``key``, in ``order``.

    Adds one ``<col><suffix>`` column per state variable. ``initial_cov`` is
    'identity' or 'observation' (the observation covariance). The initial
    mean is each series' first observation; ``order`` must not repeat within
    a series.

    Series of at most ``chunk_rows`` rows are smoothed whole, one per task.
    Longer ones (counted first) are numbered by a range-partitioned sort and
    cut into chunks of ``chunk_rows``: each chunk is summarised as affine maps
    of its unknown boundary states in parallel, a scan over the small
    per-chunk summaries of each series fixes every boundary state, and each
    chunk is then smoothed in parallel from its exact boundary states. No task
    holds more than one chunk, however long the series. ``longest`` is a
    known bound on any series' rows; without it they are counted.
    """
    A = np.asarray(transition, dtype=float)
    Q = np.diag(np.asarray(transition_std, dtype=float) ** 2)
    R = np.diag(np.asarray(observation_std, dtype=float) ** 2)
    P0 = np.eye(len(state_cols)) if initial_cov == "identity" else R.copy()
    model = KalmanModel(A, Q, R, P0)
    d = len(state_cols)
    in_cols = list(df.columns)
    out_cols = [f"{c}{suffix}" for c in state_cols]
    schema = df.select(*in_cols, *[F.lit(0.0).alias(c) for c in out_cols]).schema
    key_type = df.schema[key].dataType.simpleString()

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        obs = pdf[state_cols].to_numpy(dtype=np.float64)
        states = model.smooth(obs)[1]
        for j, c in enumerate(out_cols):
            pdf[c] = states[:, j]
        return pdf

    lengths = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    if longest is None:
        longest = lengths.agg(F.max("_n")).first()[0] or 0
    if longest <= chunk_rows:
        return df.groupBy(key).applyInPandas(smooth, schema)
    long_series = lengths.where(F.col("_n") > chunk_rows).checkpoint(eager=True)
    short = df.join(long_series, on=key, how="left_anti").groupBy(key).applyInPandas(smooth, schema)

    from larkspur.operators.ranking import ordered_positions

    rows = ordered_positions(df.join(long_series, on=key, how="left_semi"), [F.col(order)], key=key, name="_pos")
    rows = rows.join(long_series, on=key).select(
        "*",
        F.floor(F.col("_pos") / chunk_rows).cast("long").alias("_chunk"),
        (F.floor(F.col("_pos") / chunk_rows) == F.floor((F.col("_n") - 1) / chunk_rows)).alias("_last"),
    )
    # Both passes over the rows group by (series, chunk); partitioning once
    # and checkpointing keeps the second pass free of a shuffle.
    rows = rows.repartition(key, "_chunk").checkpoint(eager=True)

    summary_schema = (
        f"`{key}` {key_type}, _chunk long, "
        "_m array<double>, _c array<double>, _bs array<double>, _bi array<double>, _b array<double>"
    )

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pos", kind="mergesort")
        obs = pdf[state_cols].to_numpy(dtype=np.float64)
        M, c, Bs, Bi, b = model.boundary_maps(obs, int(pdf["_pos"].iloc[0]), bool(pdf["_last"].iloc[0]))
        return pd.DataFrame(
            {
                key: [pdf[key].iloc[0]],
                "_chunk": [int(pdf["_chunk"].iloc[0])],
                "_m": [M.ravel()],
                "_c": [c],
                "_bs": [Bs.ravel()],
                "_bi": [Bi.ravel()],
                "_b": [b],
            }
        )

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk", kind="mergesort").reset_index(drop=True)
        n = len(pdf)
        x_in = [np.zeros(d)] * n
        x = np.zeros(d)
        for i in range(n):
            x_in[i] = x
            x = np.asarray(pdf["_m"][i]).reshape(d, d) @ x + np.asarray(pdf["_c"][i])
        x_next = [np.zeros(d)] * n
        nxt = np.zeros(d)
        for i in range(n - 1, -1, -1):
            x_next[i] = nxt
            nxt = (
                np.asarray(pdf["_bs"][i]).reshape(d, d) @ nxt
                + np.asarray(pdf["_bi"][i]).reshape(d, d) @ x_in[i]
                + np.asarray(pdf["_b"][i])
            )
        return pd.DataFrame({key: pdf[key], "_chunk": pdf["_chunk"], "_x_in": x_in, "_x_next": x_next})

    summaries = rows.groupBy(key, "_chunk").applyInPandas(summarise, summary_schema)
    boundaries = summaries.groupBy(key).applyInPandas(
        scan, f"`{key}` {key_type}, _chunk long, _x_in array<double>, _x_next array<double>"
    )

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pos", kind="mergesort").reset_index(drop=True)
        obs = pdf[state_cols].to_numpy(dtype=np.float64)
        row, start = pdf.iloc[0], int(pdf["_pos"].iloc[0])
        states = model.smooth(obs, start, row["_x_in"] if start else None, None if row["_last"] else row["_x_next"])[1]
        out = pdf[in_cols].copy()
        for j, c in enumerate(out_cols):
            out[c] = states[:, j]
        return out

    long_out = rows.join(boundaries, on=[key, "_chunk"]).groupBy(key, "_chunk").applyInPandas(finish, schema)
    return short.unionByName(long_out)


# ---------------------------------------------------------------- LOWESS at anchors


def lowess_anchor(
    df: DataFrame,
    key: str,
    x: str,
    y: str,
    frac: float,
    iterations: int = 3,
    anchors: int = 1000,
    out: str = "smoothed",
) -> DataFrame:
    """Approximate LOWESS using Spark aggregates only, far cheaper than exact LOWESS on long series.

    Each series gets ``anchors`` evenly spaced anchor positions between its
    smallest and largest x. The local line at an anchor is fitted with
    tricube weights over a half-width h = frac * range / 2 (the span of the
    frac * n nearest points when samples are evenly spaced): every point is
    joined to the anchors within h of it, and weighted sums are aggregated per
    (series, anchor), so the shuffle carries one row per anchor whatever the
    series length. Fitted values at the points are interpolated linearly
    between the two surrounding anchors; robustness passes use the median
    absolute residual per series (from a quantile sketch) and re-aggregate.
    """
    base = df.select(key, x, y, F.col(x).cast("double").alias("_lx"), F.col(y).cast("double").alias("_ly"))
    base = base.where(F.col("_lx").isNotNull() & F.col("_ly").isNotNull())
    extent = base.groupBy(key).agg(F.min("_lx").alias("_lo"), F.max("_lx").alias("_hi"))
    extent = extent.select(
        key,
        "_lo",
        "_hi",
        F.greatest((F.col("_hi") - F.col("_lo")) / (anchors - 1), F.lit(1e-9)).alias("_step"),
        F.greatest(frac * (F.col("_hi") - F.col("_lo")) / 2.0, F.lit(1e-9)).alias("_h"),
    )
    pts = base.join(extent, on=key)
    # anchors within h of a point: indices from ceil((x - h - lo)/step) to floor((x + h - lo)/step)
    first = F.greatest(F.ceil((F.col("_lx") - F.col("_h") - F.col("_lo")) / F.col("_step")), F.lit(0))
    last = F.least(F.floor((F.col("_lx") + F.col("_h") - F.col("_lo")) / F.col("_step")), F.lit(anchors - 1))
    pts = pts.withColumn("_rw", F.lit(1.0))

    def fit_anchors(points: DataFrame) -> DataFrame:
        near = points.withColumn("_a", F.explode(F.sequence(first.cast("int"), last.cast("int"))))
        ax = F.col("_lo") + F.col("_a") * F.col("_step")
        dx = F.col("_lx") - ax
        u = F.abs(dx) / F.col("_h")
        w = F.pow(F.greatest(1.0 - F.pow(u, 3), F.lit(0.0)), 3) * F.col("_rw")
        sums = near.select(key, "_a", w.alias("w"), dx.alias("dx"), F.col("_ly")).groupBy(key, "_a").agg(
            F.sum("w").alias("sw"),
            F.sum(F.col("w") * F.col("dx")).alias("swx"),
            F.sum(F.col("w") * F.col("_ly")).alias("swy"),
            F.sum(F.col("w") * F.col("dx") * F.col("dx")).alias("swxx"),
            F.sum(F.col("w") * F.col("dx") * F.col("_ly")).alias("swxy"),
        )
        mx = F.col("swx") / F.col("sw")
        my = F.col("swy") / F.col("sw")
        vx = F.col("swxx") / F.col("sw") - mx * mx
        cxy = F.col("swxy") / F.col("sw") - mx * my
        slope = F.when(vx > 1e-12 * F.col("swxx") / F.col("sw"), cxy / vx).otherwise(F.lit(0.0))
        return sums.where(F.col("sw") > 0).select(key, "_a", (my - slope * mx).alias("_fit"))

    def at_points(points: DataFrame, fits: DataFrame) -> DataFrame:
        pos = (F.col("_lx") - F.col("_lo")) / F.col("_step")
        p = points.withColumn("_a0", F.floor(pos).cast("int")).withColumn("_t", pos - F.floor(pos))
        f0 = fits.select(key, F.col("_a").alias("_a0"), F.col("_fit").alias("_f0"))
        f1 = fits.select(key, (F.col("_a") - 1).alias("_a0"), F.col("_fit").alias("_f1"))
        p = p.join(f0, on=[key, "_a0"], how="left").join(f1, on=[key, "_a0"], how="left")
        val = F.when(F.col("_f1").isNull(), F.col("_f0")).when(F.col("_f0").isNull(), F.col("_f1")).otherwise(
            F.col("_f0") * (1 - F.col("_t")) + F.col("_f1") * F.col("_t")
        )
        return p.withColumn("_fitted", val).drop("_a0", "_t", "_f0", "_f1")

    # Each pass reads the previous one twice; checkpointing (to the session's
    # checkpoint folder) keeps the plan from doubling with every pass.
    fitted = at_points(pts, fit_anchors(pts)).checkpoint()
    for _ in range(iterations):
        resid = F.col("_ly") - F.col("_fitted")
        med = fitted.groupBy(key).agg(F.percentile_approx(F.abs(resid), 0.5, 10_000).alias("_mad"))
        nxt = fitted.join(med, on=key)
        u = F.least(F.lit(1.0), F.abs(resid) / (6.0 * F.col("_mad")))
        rw = F.when(F.col("_mad") > 0, F.pow(1.0 - u * u, 2)).otherwise(F.when(resid == 0, 1.0).otherwise(0.0))
        nxt = nxt.withColumn("_rw", rw).drop("_mad", "_fitted")
        fitted = at_points(nxt, fit_anchors(nxt)).checkpoint()
    return fitted.select(key, x, y, F.col("_fitted").alias(out))


def lead_within(df: DataFrame, key: str, order: str, value: str, out: str, longest: int | None = None) -> DataFrame:
    """Adds the next row's ``value`` within ``key`` in ``order`` (see ``with_next``)."""
    from larkspur.operators.ranking import with_next

    return with_next(df, key, order, [value], prefix="_next_", longest=longest).withColumnRenamed(
        f"_next_{value}", out
    )
