"""Operators checked against brute-force versions on small rows built here."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from larkspur.functions.expressions import haversine_m
from larkspur.operators import geo
from larkspur.operators.geo import nearest_site
from larkspur.operators.knn import knn_classify
from larkspur.operators.ranking import ordered_positions, top_ties
from larkspur.operators.smoothing import (
    KalmanModel,
    kalman_by_series,
    lowess_by_series,
    lowess_numpy,
)
from larkspur.plans.weather import city_temperature
from tests.helpers import kalman_smooth_numpy


# ---------------------------------------------------------------- distributions


# ---------------------------------------------------------------- tests on Spark


def _two_samples(spark, a, b, by=None):
    rows = [("x" if by is None else by, True, float(v)) for v in a] + [
        ("x" if by is None else by, False, float(v)) for v in b
    ]
    return spark.createDataFrame(rows, "key string, grp boolean, v double")


# ---------------------------------------------------------------- ranking


def test_top_ties_keeps_all_ties_and_drops_nulls(spark):
    rows = [("h1", "a", 5), ("h1", "b", 5), ("h1", "c", 3), ("h2", "d", None), ("h2", "e", 1), (None, "f", 9)]
    df = spark.createDataFrame(rows, "hour string, title string, views long")
    got = sorted((r.hour, r.title) for r in top_ties(df, ["hour"], "views").collect())
    assert got == [("h1", "a"), ("h1", "b"), ("h2", "e")]


def test_ordered_positions_match_a_window(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"k": rng.integers(0, 4, 500).astype(str), "v": rng.integers(0, 50, 500), "u": np.arange(500)})
    df = spark.createDataFrame(pdf).repartition(7)
    got = ordered_positions(df, [F.col("v").desc(), F.col("u").asc()], key="k", name="pos").toPandas()
    pdf = pdf.sort_values(["k", "v", "u"], ascending=[True, False, True])
    pdf["pos"] = pdf.groupby("k").cumcount()
    merged = got.merge(pdf, on=["k", "u"], suffixes=("", "_want"))
    assert len(merged) == 500
    assert (merged["pos"] == merged["pos_want"]).all()


# ---------------------------------------------------------------- nearest site


@pytest.mark.parametrize("n_sites", [1, 7, 60])
def test_nearest_site_equals_distances_to_all_sites(spark, n_sites):
    rng = np.random.default_rng(7)
    sites = pd.DataFrame(
        {
            "station": [f"S{i:03d}" for i in range(60)],
            "latitude": rng.uniform(-80, 80, 60),
            "longitude": rng.uniform(-180, 180, 60),
            "avg_tmax": rng.uniform(0, 300, 60),
        }
    )
    # Invented points, including a pole, the date line and a point on a site.
    pts = pd.DataFrame(
        {
            "latitude": list(rng.uniform(-89, 89, 40)) + [90.0, 0.0, sites.latitude[0]],
            "longitude": list(rng.uniform(-180, 180, 40)) + [0.0, 180.0, sites.longitude[0]],
        }
    )
    sites = sites.head(n_sites)
    # A second site at the same place comes later by name, and so is never chosen.
    s = spark.createDataFrame(pd.concat([sites, sites.assign(station="T" + sites.station)]))
    found = nearest_site(spark.createDataFrame(pts), s, "station", ["avg_tmax"]).toPandas()
    assert len(found) == len(pts)
    lat, lon = np.radians(sites.latitude.to_numpy()), np.radians(sites.longitude.to_numpy())
    for row in found.itertuples():
        p, q = math.radians(row.latitude), math.radians(row.longitude)
        a = np.sin((lat - p) / 2) ** 2 + np.cos(lat) * math.cos(p) * np.sin((lon - q) / 2) ** 2
        distance = 2 * 6_371_000 * np.arcsin(np.sqrt(a))
        assert row.station == sites.station[distance.argmin()] and row.avg_tmax == sites.avg_tmax[distance.argmin()]
        assert row.distance_m == pytest.approx(distance.min(), abs=1e-3)


def test_nearest_site_compares_a_point_with_few_sites_of_a_crowd(spark, monkeypatch):
    rng = np.random.default_rng(3)
    crowd = pd.DataFrame({"latitude": rng.normal(45, 0.1, 700), "longitude": rng.normal(7, 0.1, 700)})
    # A few sites far away, so that the crowd is not spread over the whole range.
    sites = pd.concat([crowd, pd.DataFrame({"latitude": [-60.0, 0.0], "longitude": [100.0, -120.0]})])
    sites["station"] = [f"S{i:03d}" for i in range(len(sites))]
    compared = spark.sparkContext.accumulator(0)

    def counted(*places):
        @F.pandas_udf("double")
        def count(distance: pd.Series) -> pd.Series:
            compared.add(len(distance))
            return distance

        return count(haversine_m(*places))

    monkeypatch.setattr(geo, "haversine_m", counted)
    points = spark.createDataFrame(crowd + 0.001)
    assert len(nearest_site(points, spark.createDataFrame(sites), "station", []).toPandas()) == 700
    assert 700 <= compared.value < 700 * 100


def test_city_temperature_takes_the_nearest_of_crowded_stations(spark):
    sites = [(f"S{i:03d}", 45 + i / 1000, 7.0, float(i)) for i in range(300)]
    stations = spark.createDataFrame(sites, "station string, latitude double, longitude double, avg_tmax double")
    towns = [(f"Town {i}", 1000, 2e6, 45.0001 + i / 1000, 7.0) for i in range(300)]
    cities = spark.createDataFrame(towns, "name string, population long, area double, latitude double, longitude double")
    got = {row.name_: row.avg_tmax for row in city_temperature(cities, stations).withColumnRenamed("name", "name_").collect()}
    assert got == {f"Town {i}": i / 10 for i in range(300)}


# ---------------------------------------------------------------- kNN


def _brute_knn(train: pd.DataFrame, q: np.ndarray, k: int) -> str:
    d = np.sqrt(((train[["x", "y", "z"]].to_numpy() - q) ** 2).sum(axis=1))
    order = np.argsort(d, kind="mergesort")[:k]
    near = train.iloc[order].assign(d=d[order])
    if (near.d == 0).any():
        votes = near[near.d == 0].groupby("label").size().astype(float)
    else:
        votes = near.assign(w=1 / near.d).groupby("label").w.sum()
    best = votes.max()
    return sorted(votes[votes == best].index)[0]


@pytest.mark.parametrize("limit", [0, 1000], ids=["cells", "broadcast"])
def test_knn_matches_brute_force(spark, limit):
    rng = np.random.default_rng(11)
    train = pd.DataFrame(rng.uniform(0, 1, (300, 3)), columns=["x", "y", "z"])
    train["label"] = np.where(train.x + train.y > 1, "p", np.where(train.z > 0.5, "q", "r"))
    train = pd.concat([train, train.iloc[:20]])  # copies count as neighbours
    queries = pd.DataFrame(rng.uniform(0, 1, (80, 3)), columns=["x", "y", "z"])
    queries = pd.concat([queries, train.iloc[:3][["x", "y", "z"]]])  # exact matches
    queries["qid"] = np.arange(len(queries))
    got = knn_classify(
        spark.createDataFrame(train), spark.createDataFrame(queries), ["x", "y", "z"], "label", 7, broadcast_limit=limit
    )
    got = got.toPandas().set_index("qid")
    agree = sum(got.loc[i, "prediction"] == _brute_knn(train, row[["x", "y", "z"]].to_numpy(), 7) for i, row in queries.set_index("qid").iterrows())
    assert agree == len(queries)


def test_knn_in_cells_broadcasts_no_points(spark):
    train = spark.range(60).selectExpr("id / 60 AS x", "id % 7 / 7 AS y", "if(id < 30, 'low', 'high') AS label")
    queries = spark.range(40).selectExpr("id AS qid", "id / 40 AS x", "id % 5 / 5 AS y")
    found = knn_classify(train, queries, ["x", "y"], "label", 3, broadcast_limit=0)
    assert len(found.collect()) == 40
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_knn_keeps_many_points_off_the_driver(spark, monkeypatch):
    train = spark.range(30_000).select((F.col("id") % 200).alias("x"), (F.col("id") / 200).cast("int").alias("y"), (F.col("id") % 2).cast("string").alias("label"))
    queries = spark.createDataFrame([(3, 7), (198, 149)], "x int, y int")
    monkeypatch.setattr(type(train), "toPandas", lambda frame: pytest.fail("training points were collected"))
    found = knn_classify(train, queries, ["x", "y"], "label", 1)
    assert {(r.x, r.y, r.prediction) for r in found.collect()} == {(3, 7, "1"), (198, 149, "0")}


@pytest.mark.parametrize("limit", [0, 1000], ids=["cells", "broadcast"])
def test_knn_null_query_gets_no_prediction(spark, limit):
    train = spark.createDataFrame([(0.0, 0.0, 0.0, "a"), (1.0, 1.0, 1.0, "b")], "x double, y double, z double, label string")
    queries = spark.createDataFrame([(1, 0.1, 0.1, 0.1), (2, None, 0.5, 0.5)], "qid int, x double, y double, z double")
    got = {r.qid: r.prediction for r in knn_classify(train, queries, ["x", "y", "z"], "label", 1, broadcast_limit=limit).collect()}
    assert got == {1: "a", 2: None}


# ---------------------------------------------------------------- smoothing


def test_lowess_matches_direct_weighted_fits():
    rng = np.random.default_rng(5)
    x = np.sort(rng.uniform(0, 100, 120))
    y = np.sin(x / 10) + rng.normal(0, 0.1, 120)
    y[50] += 5  # one outlier
    got = lowess_numpy(x, y, 0.2, 0)
    k = int(np.floor(0.2 * 120))
    for i in (0, 17, 60, 119):
        d = np.abs(x - x[i])
        idx = np.argsort(d, kind="mergesort")[:k]
        h = d[idx].max()
        w = (1 - (d[idx] / h) ** 3) ** 3
        A = np.vstack([np.ones(k), x[idx]]).T * np.sqrt(w)[:, None]
        coef, *_ = np.linalg.lstsq(A, y[idx] * np.sqrt(w), rcond=None)
        assert got[i] == pytest.approx(coef[0] + coef[1] * x[i], abs=1e-8)


def test_lowess_straight_line_is_exact():
    x = np.arange(50, dtype=float)
    y = 3 * x + 2
    assert np.allclose(lowess_numpy(x, y, 0.1, 3), y)


def test_kalman_matches_joint_gaussian_solve():
    rng = np.random.default_rng(2)
    n, d = 6, 2
    A = np.array([[0.9, 0.1], [0.0, 0.8]])
    Q = np.diag([0.3, 0.2])
    R = np.diag([0.5, 0.4])
    P0 = np.eye(d)
    obs = rng.normal(0, 1, (n, d))
    x0 = obs[0]
    got = kalman_smooth_numpy(obs, A, Q, R, x0, P0)
    # Joint prior of the stacked states, then the posterior mean given all observations.
    cov = np.zeros((n * d, n * d))
    covs = [P0]
    for t in range(1, n):
        covs.append(A @ covs[-1] @ A.T + Q)
    for s in range(n):
        for t in range(n):
            if s <= t:
                block = np.linalg.matrix_power(A, t - s) @ covs[s]
            else:
                block = (np.linalg.matrix_power(A, s - t) @ covs[t]).T
            cov[t * d:(t + 1) * d, s * d:(s + 1) * d] = block
    mean = np.concatenate([np.linalg.matrix_power(A, t) @ x0 for t in range(n)])
    noise = np.kron(np.eye(n), R)
    post = mean + cov @ np.linalg.solve(cov + noise, obs.reshape(-1) - mean)
    assert np.allclose(got.reshape(-1), post, atol=1e-9)


def _chunk_states_by_hand(obs, A, Q, R, P0, size):
    """Stitches a series from chunks of ``size`` the way the chunked job does, without Spark."""
    starts = list(range(0, len(obs), size))
    model = KalmanModel(A, Q, R, P0)
    maps = [model.boundary_maps(obs[s:s + size], s, s == starts[-1]) for s in starts]
    x_in, x = [], np.zeros(A.shape[0])
    for M, c, *_ in maps:
        x_in.append(x)
        x = M @ x + c
    x_next, nxt = [None] * len(maps), np.zeros(A.shape[0])
    for i in range(len(maps) - 1, -1, -1):
        x_next[i] = nxt
        _, _, Bs, Bi, b = maps[i]
        nxt = Bs @ nxt + Bi @ x_in[i] + b
    parts = [
        model.smooth(obs[s:s + size], s, x_in[i] if s else None, None if s == starts[-1] else x_next[i])[1]
        for i, s in enumerate(starts)
    ]
    return np.vstack(parts)


@pytest.mark.parametrize("n", [1, 2, 3, 30, 700])
def test_settled_gains_equal_step_by_step_smoothing(n):
    rng = np.random.default_rng(n)
    models = [
        ([[0.99, 0.5, 0.2, -0.001], [0.1, 0.4, 2.1, 0.0], [0.0, 0.0, 0.95, 0.0], [0.0, 0.0, 0.0, 1.0]], [0.5, 1, 0.5, 10], [3, 10, 1, 100]),
        ([[1.0, 0.3], [0.0, 1.0]], [0.01, 0.0], [1.0, 1.0]),  # never quite settles
    ]
    for A, q, r in models:
        A, Q, R = np.array(A), np.diag(np.square(q)).astype(float), np.diag(np.square(r)).astype(float)
        model = KalmanModel(A, Q, R, np.eye(len(A)))
        for _ in range(2):
            obs = np.cumsum(rng.normal(0, 1, (n, len(A))), axis=0) * r
            whole = kalman_smooth_numpy(obs, A, Q, R, obs[0], np.eye(len(A)))
            assert np.allclose(model.smooth(obs)[1], whole, rtol=1e-9, atol=1e-9)


def test_gains_are_computed_once_for_a_long_series():
    model = KalmanModel(np.eye(2) * 0.9, np.eye(2), np.eye(2), np.eye(2))
    assert model.smooth(np.ones((200_000, 2)))[1].shape == (200_000, 2)
    assert model.settled and len(model.forward) < 100


@pytest.mark.parametrize("size", [1, 3, 7, 40])
def test_kalman_chunks_stitch_to_the_whole_series(size):
    rng = np.random.default_rng(8)
    A = np.array([[0.95, 0.2, 0.0], [0.0, 0.9, 0.1], [0.05, 0.0, 0.97]])
    Q = np.diag([0.2, 0.1, 0.3])
    R = np.diag([0.6, 0.5, 0.4])
    obs = np.cumsum(rng.normal(0, 1, (40, 3)), axis=0)
    for P0 in (np.eye(3), R):
        whole = kalman_smooth_numpy(obs, A, Q, R, obs[0], P0)
        assert np.allclose(_chunk_states_by_hand(obs, A, Q, R, P0, size), whole, rtol=1e-9, atol=1e-9)


def test_kalman_by_series_long_series_in_chunks_match_whole(spark):
    rng = np.random.default_rng(9)
    A = [[0.99, 0.1], [0.0, 0.95]]
    t_std, o_std = [0.5, 0.3], [1.0, 2.0]
    rows = []
    for key, n in (("a", 1), ("b", 5), ("c", 23), ("d", 30)):
        vals = np.cumsum(rng.normal(0, 1, (n, 2)), axis=0)
        order = rng.permutation(n)  # rows arrive out of order
        rows += [(key, int(i) * 10, float(vals[i, 0]), float(vals[i, 1])) for i in order]
    df = spark.createDataFrame(rows, "k string, t long, u double, v double")
    got = kalman_by_series(df, "k", "t", ["u", "v"], A, t_std, o_std, chunk_rows=6).toPandas()
    whole = kalman_by_series(df, "k", "t", ["u", "v"], A, t_std, o_std).toPandas()
    assert len(got) == len(rows) == len(whole)
    merged = got.merge(whole, on=["k", "t"], suffixes=("", "_w"))
    assert len(merged) == len(rows)
    assert np.allclose(merged[["u_s", "v_s"]].to_numpy(), merged[["u_s_w", "v_s_w"]].to_numpy(), rtol=1e-9, atol=1e-9)
    first = merged.sort_values(["k", "t"]).groupby("k").head(1)
    direct = {
        k: kalman_smooth_numpy(g.sort_values("t")[["u", "v"]].to_numpy(), np.asarray(A), np.diag(np.square(t_std)),
                               np.diag(np.square(o_std)), g.sort_values("t")[["u", "v"]].to_numpy()[0], np.eye(2))[0]
        for k, g in pd.DataFrame(rows, columns=["k", "t", "u", "v"]).groupby("k")
    }
    for r in first.itertuples():
        assert np.allclose([r.u_s, r.v_s], direct[r.k], rtol=1e-9, atol=1e-9)


# ---------------------------------------------------------------- colour names


def test_name_to_rgb_known_unknown_and_null(spark):
    from larkspur.functions.colour import name_to_rgb

    df = spark.createDataFrame([("pink",), ("green",), ("teal",), (None,), ("Red",)], "name string")
    r, g, b = name_to_rgb("name")
    got = [tuple(x) for x in df.select("name", r, g, b).collect()]
    assert got == [
        ("pink", 255, 184, 184),
        ("green", 0, 231, 0),
        ("teal", None, None, None),
        (None, None, None, None),
        ("Red", None, None, None),  # names are matched exactly
    ]


def test_grid_display_paints_each_cell_with_its_prediction(spark, data_dir):
    from larkspur.functions.colour import NAME_RGB
    from larkspur.plans import colours

    pdf = colours.colour_grid_display_query(spark, f"{data_dir}/sf0.001").toPandas()
    assert len(pdf) == 300 * 300
    want = pdf["prediction"].map(lambda n: NAME_RGB.get(n, (None, None, None)))
    got = list(zip(pdf.display_r, pdf.display_g, pdf.display_b))
    assert [tuple(None if pd.isna(v) else int(v) for v in t) for t in got] == list(want)


# ---------------------------------------------------------------- summaries


def test_quartiles_by_position_match_percentile_path(spark):
    from larkspur.operators.aggregates import describe_measures

    rng = np.random.default_rng(4)
    rows = [("hot", float(v), float(w)) for v, w in zip(rng.normal(0, 1, 400), rng.integers(0, 5, 400))]
    rows += [("small", 1.0, None), ("small", 3.0, None), ("one", 2.5, 7.0), ("empty", None, None)]
    rows += [(None, 4.0, 1.0), (None, 6.0, 2.0)]  # a null key is a group of its own
    df = spark.createDataFrame(rows, "k string, a double, b double").repartition(5)
    by_pct = describe_measures(df, ["k"], ["a", "b"]).toPandas().sort_values(["k", "measure"], na_position="first")
    by_pos = describe_measures(df, ["k"], ["a", "b"], group_limit=0).toPandas().sort_values(["k", "measure"], na_position="first")
    assert len(by_pct) == len(by_pos) == 10
    for col in ["n", "mean", "std", "min", "q25", "q50", "q75", "max"]:
        assert np.allclose(by_pct[col].to_numpy(dtype=float), by_pos[col].to_numpy(dtype=float), rtol=1e-12, equal_nan=True), col
    hot = np.sort(np.array([r[1] for r in rows if r[0] == "hot"]))
    row = by_pos[(by_pos["k"] == "hot") & (by_pos["measure"] == "a")].iloc[0]
    assert row["q25"] == pytest.approx(np.quantile(hot, 0.25), rel=1e-12)
    assert row["q75"] == pytest.approx(np.quantile(hot, 0.75), rel=1e-12)


@pytest.mark.parametrize("window_limit", [5_000_000, 0], ids=["window", "positions"])
def test_stratified_split_quota_per_label_with_null_label(spark, monkeypatch, window_limit):
    from larkspur.operators import models
    from larkspur.operators.models import stratified_split

    monkeypatch.setattr(models, "SPLIT_WINDOW_LIMIT", window_limit)
    rows = [(i, "a") for i in range(37)] + [(100 + i, "b") for i in range(5)] + [(200 + i, None) for i in range(8)]
    got = stratified_split(spark.createDataFrame(rows, "id int, label string"), ["id"], "label", 0.25, 7).toPandas()
    assert len(got) == len(rows)
    valid = got[got["split"] == "valid"]
    assert (valid["label"] == "a").sum() == 9 and (valid["label"] == "b").sum() == 1
    assert valid["label"].isna().sum() == 2


def test_stratified_split_window_and_positions_pick_the_same_rows(spark, monkeypatch):
    from larkspur.operators import models

    rng = np.random.default_rng(13)
    rows = [(int(i), str(rng.choice(["a", "b", "c"])) if i % 11 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, label string").repartition(6)
    by_window = models.stratified_split(df, ["id"], "label", 0.25, 7).toPandas().set_index("id")["split"]
    monkeypatch.setattr(models, "SPLIT_WINDOW_LIMIT", 0)
    by_positions = models.stratified_split(df, ["id"], "label", 0.25, 7).toPandas().set_index("id")["split"]
    assert by_window.sort_index().equals(by_positions.sort_index())



@pytest.mark.parametrize("frac", [0.1, 0.35])
def test_lowess_long_series_in_padded_chunks_match_whole(spark, frac):
    rng = np.random.default_rng(12)
    rows = []
    for key, n in (("a", 1), ("b", 2), ("c", 30), ("d", 57), ("e", 120)):
        x = rng.permutation(n) * 3.0 + rng.uniform(0, 1, n)  # rows arrive out of order
        y = np.sin(x / 20) + rng.normal(0, 0.2, n)
        if n > 10:
            y[n // 2] += 8  # an outlier for the robustness passes
        rows += [(key, float(a), float(b)) for a, b in zip(x, y)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    got = lowess_by_series(df, "k", "x", "y", frac, 3, "fit", chunk_rows=7).toPandas()
    assert len(got) == len(rows)
    for key, g in got.groupby("k"):
        want = lowess_numpy(g["x"].to_numpy(), g["y"].to_numpy(), frac, 3)
        assert np.allclose(g["fit"].to_numpy(), want, rtol=1e-12, atol=1e-12), key


@pytest.mark.parametrize("limit", [5_000_000, 0], ids=["window", "positions"])
def test_with_next_pairs_each_row_with_its_successor(spark, limit):
    from larkspur.operators.ranking import with_next

    rng = np.random.default_rng(31)
    rows = [(k, int(t), float(t) * 2) for k in ("a", "b", None) for t in rng.permutation(25)] + [("solo", 3, 6.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double").repartition(4)
    got = with_next(df, "k", "t", ["v"], limit=limit).toPandas()
    want = pd.DataFrame(rows, columns=["k", "t", "v"]).sort_values(["k", "t"])
    want["_next_v"] = want.groupby("k", dropna=False)["v"].shift(-1)
    merged = got.merge(want, on=["k", "t"], suffixes=("", "_w"))
    assert len(got) == len(rows) and len(merged) == len(rows)
    assert np.allclose(merged["_next_v"].to_numpy(dtype=float), merged["_next_v_w"].to_numpy(dtype=float), equal_nan=True)


def test_anchor_lowess_stays_close_to_exact_lowess(spark):
    from larkspur.operators.smoothing import lowess_anchor

    # Made-up evenly sampled signal with noise and a few outliers.
    rng = np.random.default_rng(37)
    x = np.arange(2000, dtype=float)
    truth = np.sin(x / 150.0)
    y = truth + rng.normal(0, 0.1, len(x))
    y[[100, 900, 1500]] += 5
    df = spark.createDataFrame([("s", float(a), float(b)) for a, b in zip(x, y)], "k string, x double, y double")
    got = lowess_anchor(df, "k", "x", "y", 0.05, 3, anchors=400).toPandas().sort_values("x")
    exact = lowess_numpy(x, y, 0.05, 3)
    assert len(got) == len(x)
    assert np.max(np.abs(got["smoothed"].to_numpy() - exact)) < 0.05
    assert np.sqrt(np.mean((got["smoothed"].to_numpy() - truth) ** 2)) < 0.05


# ---------------------------------------------------------------- principal components


def test_principal_components_equal_a_decomposition_of_all_rows(spark):
    from larkspur.operators.models import pca_2d

    rng = np.random.default_rng(6)
    rows = rng.normal(size=(80, 4)) @ rng.normal(size=(4, 4)) + 5
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id long, f array<double>").repartition(3)
    found = pca_2d(df, "f", 4).toPandas().sort_values("id")
    centred = rows - rows.mean(0)
    for name, loading in zip(("pc1", "pc2"), np.linalg.svd(centred)[2], strict=False):
        wanted = centred @ (loading * np.sign(loading[np.abs(loading).argmax()]))
        assert np.allclose(found[name], wanted, atol=1e-9)
    assert [tuple(r) for r in pca_2d(df.limit(1), "f", 4).select("pc1", "pc2").collect()] == [(0.0, 0.0)]
    assert pca_2d(df.limit(0), "f", 4).count() == 0
