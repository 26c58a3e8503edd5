"""Jobs without a SQL statement, checked against direct NumPy and pandas computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from larkspur.plans import comments, tracks

FOLDERS = ["sf0.001", "odd"]


def _best_offsets_by_hand(accel: pd.DataFrame, phone: pd.DataFrame) -> dict:
    def micros(s):
        return pd.to_datetime(s, utc=True).dt.as_unit("us").astype("int64")

    width = 4_000_000
    a = accel.assign(us=micros(accel["timestamp"]))
    a["bucket"] = np.round(a["us"].to_numpy() / width).astype(np.int64)
    a_means = a.groupby(["track_id", "bucket"])["x"].mean()
    best = {}
    for track in sorted(set(accel["track_id"]) & set(phone["track_id"])):
        p = phone[phone["track_id"] == track]
        p_us = micros(p["datetime"]).to_numpy()
        am = a_means.loc[track] if track in a_means.index.get_level_values(0) else pd.Series(dtype=float)
        scores = []
        for step in range(-50, 51):
            buckets = np.round((p_us + step * 100_000) / width).astype(np.int64)
            pm = pd.Series(p["gFx"].to_numpy(), index=buckets).groupby(level=0).mean()
            both = am.dropna().index.intersection(pm.dropna().index)
            scores.append((float((am.loc[both] * pm.loc[both]).sum()) if len(both) else 0.0, step))
        top = max(s for s, _ in scores)
        mag = max(abs(s) for s, _ in scores)
        step = min(st for s, st in scores if s >= top - 1e-9 * mag)  # equal up to summation rounding
        best[track] = (step / 10.0, top)
    return best


@pytest.mark.parametrize("folder", FOLDERS)
def test_clock_offset_matches_brute_force(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    accel = pd.read_parquet(f"{path}/accel_readings.parquet")
    phone = pd.read_parquet(f"{path}/phone_readings.parquet")
    want = _best_offsets_by_hand(accel, phone)
    got = {r.track_id: (r.offset, r.score) for r in tracks.clock_offset_search_query(spark, path).collect()}
    assert set(got) == set(want)
    for track, (offset, score) in want.items():
        assert got[track][0] == pytest.approx(offset, abs=1e-9)
        assert got[track][1] == pytest.approx(score, rel=1e-9, abs=1e-9)


# ---------------------------------------------------------------- A/B test


# ---------------------------------------------------------------- weather and colour models


@pytest.fixture(scope="module")
def weather_feature_tables(spark, data_dir):
    from larkspur.plans import weather

    return {
        folder: weather.weather_features_query(spark, f"{data_dir}/{folder}").checkpoint(eager=True)
        for folder in FOLDERS
    }


@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_split_keeps_city_shares_and_ignores_row_order(spark, weather_feature_tables, folder):
    from larkspur.plans import weather

    feats = weather_feature_tables[folder]
    split = weather.weather_stratified_split(feats).toPandas()
    labelled = feats.where("city IS NOT NULL").count()
    assert len(split) == labelled
    for city, g in split.groupby("city"):
        n, valid = len(g), int((g["split"] == "valid").sum())
        assert valid in (n // 4, -(-n // 4)), city
    again = weather.weather_stratified_split(feats.repartition(7).orderBy(F.rand(3))).toPandas()
    merged = split.merge(again, on=["station", "year"])
    assert len(merged) == len(split) and (merged["split_x"] == merged["split_y"]).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_min_max_scale_matches_numpy(spark, weather_feature_tables, folder):
    from larkspur.plans import weather

    feats = weather_feature_tables[folder]
    raw = feats.toPandas().sort_values(["station", "year"]).reset_index(drop=True)
    got = weather.weather_min_max_scale(feats).toPandas().sort_values(["station", "year"]).reset_index(drop=True)
    x = np.array([np.asarray(v, dtype=float) for v in raw["features"]]) if len(raw) else np.empty((0, 60))
    lo, hi = np.nanmin(x, axis=0), np.nanmax(x, axis=0)
    span = hi - lo
    with np.errstate(invalid="ignore", divide="ignore"):
        want = np.where(span > 0, (x - lo) / np.where(span > 0, span, 1), 0.0)
    want = np.where(np.isnan(x), np.nan, want)
    have = np.array([np.asarray([np.nan if v is None else v for v in row], dtype=float) for row in got["scaled"]])
    assert np.allclose(have, want, rtol=1e-9, atol=1e-12, equal_nan=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_pca_laws(spark, weather_feature_tables, folder):
    from larkspur.plans import weather

    pcs = weather.weather_pca(weather_feature_tables[folder]).toPandas()
    if len(pcs) < 3:
        return
    p1, p2 = pcs["pc1"].to_numpy(), pcs["pc2"].to_numpy()
    scale = max(1.0, np.abs(p1).max())
    assert abs(p1.mean()) < 1e-9 * scale and abs(p2.mean()) < 1e-9 * scale
    assert abs(np.mean(p1 * p2)) < 1e-8 * scale * scale
    assert p1.var() >= p2.var() - 1e-12


@pytest.mark.parametrize("folder", FOLDERS)
def test_kmeans_rows_are_nearest_to_their_own_centre(spark, weather_feature_tables, folder):
    from larkspur.plans import weather

    feats = weather_feature_tables[folder]
    clusters = weather.weather_kmeans(feats).toPandas()
    scaled = weather.weather_min_max_scale(feats.where("city IS NOT NULL")).toPandas()
    rows = scaled.merge(clusters, on=["station", "year"])
    assert len(rows) == len(clusters) == len(scaled)
    x = np.array([np.asarray(v, dtype=float) for v in rows["scaled"]])
    labels = rows["cluster"].to_numpy()
    assert set(labels) <= set(range(9))
    if len(np.unique(x, axis=0)) >= 9:
        assert len(set(labels)) == 9
    centres = {c: x[labels == c].mean(axis=0) for c in np.unique(labels)}
    ids = sorted(centres)
    dist = np.stack([((x - centres[c]) ** 2).sum(axis=1) for c in ids], axis=1)
    own = dist[np.arange(len(x)), [ids.index(c) for c in labels]]
    assert np.all(own <= dist.min(axis=1) + 1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_colour_holdout_split_share_and_copies(spark, data_dir, folder):
    from larkspur.plans import colours

    got = colours.colour_holdout_split_query(spark, f"{data_dir}/{folder}").toPandas()
    n = len(got)
    assert n == len(pd.read_parquet(f"{data_dir}/{folder}/colours.parquet"))
    valid = int((got["split"] == "valid").sum())
    assert abs(valid - n / 4) <= 3 * np.sqrt(0.1875 * n)
    sides = got.groupby(["R", "G", "B", "Label"], dropna=False)["split"].nunique()
    assert (sides == 1).all()  # identical rows land on the same side


@pytest.mark.parametrize("folder", FOLDERS)
def test_walk_fusion_matches_pandas(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    accel = pd.read_parquet(f"{path}/accel_readings.parquet")
    phone = pd.read_parquet(f"{path}/phone_readings.parquet")
    points = pd.read_parquet(f"{path}/track_points.parquet")
    offsets = _best_offsets_by_hand(accel, phone)

    def bucket(us):
        return np.round(np.asarray(us, dtype=np.int64) / 4_000_000).astype(np.int64)

    def micros(s):
        return pd.to_datetime(s, utc=True).dt.as_unit("us").astype("int64")

    a = accel.assign(b=bucket(micros(accel["timestamp"]))).groupby(["track_id", "b"])[["x"]].mean()
    shift = phone["track_id"].map(lambda t: round(offsets[t][0] * 10) * 100_000 if t in offsets else np.nan)
    ph = phone[shift.notna()].assign(b=bucket(micros(phone["datetime"])[shift.notna()] + shift[shift.notna()].astype(np.int64)))
    p = ph.groupby(["track_id", "b"])[["gFx", "Bx", "By"]].mean()
    pts = points[points["ts"].notna()]
    g = pts.assign(b=bucket(micros(pts["ts"]))).groupby(["track_id", "b"])[["lat", "lon"]].mean()
    want = a.join(p, how="inner").join(g, how="inner").reset_index()
    got = tracks.walk_fusion_query(spark, path).toPandas()
    got["b"] = (pd.to_datetime(got["datetime"], utc=True).dt.as_unit("us").astype("int64") // 4_000_000).astype(np.int64)
    merged = got.merge(want, on=["track_id", "b"], suffixes=("", "_w"))
    assert len(got) == len(want) == len(merged)
    for c in ["x", "gFx", "Bx", "By", "lat", "lon"]:
        assert np.allclose(merged[c].to_numpy(dtype=float), merged[f"{c}_w"].to_numpy(dtype=float), rtol=1e-9, equal_nan=True), c


def test_model_grid_predictions_cover_every_model_and_cell(spark, data_dir):
    from larkspur.plans import colours

    path = f"{data_dir}/sf0.001"
    got = colours.colour_model_grid_predictions_query(spark, path).toPandas()
    labels = set(pd.read_parquet(f"{path}/colours.parquet")["Label"])
    assert sorted(got["model"].unique()) == ["bayes_lab", "bayes_rgb", "forest_hsv", "forest_rgb", "knn_lab", "knn_rgb"]
    assert (got.groupby("model").size() == 300 * 300).all()
    assert not got.duplicated(["model", "lab_a", "lab_b"]).any()
    assert set(got["prediction"]) <= labels


@pytest.mark.parametrize("folder", FOLDERS)
def test_walk_offsets_report_matches_search_and_fusion(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    want = _best_offsets_by_hand(
        pd.read_parquet(f"{path}/accel_readings.parquet"), pd.read_parquet(f"{path}/phone_readings.parquet")
    )
    marks = tracks.walk_fusion_query(spark, path).groupBy("track_id").count().toPandas().set_index("track_id")["count"]
    got = tracks.walk_offsets_report_query(spark, path).toPandas().set_index("track_id")
    assert set(got.index) == set(want)
    for track, (offset, _) in want.items():
        assert got.loc[track, "offset"] == f"{offset:.1f}"
        assert got.loc[track, "fused_marks"] == int(marks.get(track, 0))


def test_city_accuracy_is_share_of_held_out_rows(spark, data_dir):
    from larkspur.plans import weather

    path = f"{data_dir}/sf0.01"
    row = weather.weather_city_accuracy_query(spark, path).first()
    split = weather.weather_stratified_split_query(spark, path).toPandas()
    assert row["n_valid"] == int((split["split"] == "valid").sum())
    if row["n_valid"]:
        assert 0.0 <= row["accuracy"] <= 1.0
        assert (row["accuracy"] * row["n_valid"]) == pytest.approx(round(row["accuracy"] * row["n_valid"]), abs=1e-9)


def test_shifted_bucket_means_match_per_shift_computation(spark):
    from larkspur.plans.tracks import _shifted_bucket_means

    # Made-up readings: some land exactly halfway between 4 s marks under some
    # shifts (ties go to the even mark), one value is null, some precede 1970.
    times_us = [2_000_000, 6_000_000, 10_000_000, 5_950_000, 123_456_789, -2_000_000, -7_300_001, 0, 9_999_999]
    rows = [(1 if i % 2 else 2, t, None if i == 4 else float(i) - 3.5) for i, t in enumerate(times_us)]
    pdf = pd.DataFrame(rows, columns=["track_id", "us", "gFx"])
    df = spark.createDataFrame(pdf).selectExpr("track_id", "timestamp_micros(us) AS datetime", "gFx")
    got = _shifted_bucket_means(df, 4_000_000, -50, 50).toPandas()
    want = []
    for step in range(-50, 51):
        shifted = pdf.assign(bucket=np.round((pdf["us"] + step * 100_000) / 4_000_000).astype(np.int64), step=step)
        for (track, bucket), grp in shifted.groupby(["track_id", "bucket"]):
            if grp["gFx"].notna().any():
                want.append((track, step, bucket, grp["gFx"].mean()))
    want = pd.DataFrame(want, columns=["track_id", "step", "bucket", "g"])
    merged = got.merge(want, on=["track_id", "step", "bucket"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert np.allclose(merged["g_x"], merged["g_y"], rtol=1e-12, atol=1e-12)


# ---------------------------------------------------------------- planted structure


def test_clock_offset_recovers_a_planted_shift(spark):
    # Made-up walk: one movement signal seen by both devices, the phone's clock
    # running 1.3 s behind, so shifting the phone by +1.3 s aligns them.
    t = np.arange(0, 600, 0.05)
    signal = np.sin(2 * np.pi * t / 37) + 0.6 * np.sin(2 * np.pi * t / 53 + 1)
    start = 1_500_000_000_000_000
    accel = pd.DataFrame({"track_id": 5, "us": start + (t * 1e6).astype(np.int64), "x": signal})
    phone = pd.DataFrame({"track_id": 5, "us": start + ((t - 1.3) * 1e6).round().astype(np.int64), "gFx": signal})
    a = spark.createDataFrame(accel).selectExpr("track_id", "timestamp_micros(us) AS timestamp", "x")
    p = spark.createDataFrame(phone).selectExpr("track_id", "timestamp_micros(us) AS datetime", "gFx")
    got = tracks.clock_offset_search(a, p).first()
    assert got.offset == pytest.approx(1.3, abs=1e-9)


def test_kmeans_recovers_planted_groups(spark):
    from larkspur.operators.models import kmeans_best_of

    rng = np.random.default_rng(17)
    centres = np.array([[0, 0, 0], [5, 5, 0], [0, 5, 5], [5, 0, 5]], dtype=float)
    rows = [(i, int(g), [float(v) for v in centres[g] + rng.normal(0, 0.3, 3)]) for i, g in enumerate(rng.integers(0, 4, 200))]
    df = spark.createDataFrame(rows, "id int, planted int, f array<double>")
    got = kmeans_best_of(df, "f", k=4, restarts=3, seed=1).toPandas()
    pairs = got.groupby("planted")["cluster"].agg(lambda s: s.nunique())
    assert (pairs == 1).all() and got.groupby("cluster")["planted"].nunique().eq(1).all()


def test_pca_recovers_a_planted_direction(spark):
    from larkspur.operators.models import pca_2d

    rng = np.random.default_rng(23)
    along = rng.normal(0, 3, 300)
    direction = np.array([2.0, 1.0, -2.0]) / 3.0
    pts = np.outer(along, direction) + rng.normal(0, 0.1, (300, 3))
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(pts)], "id int, f array<double>")
    got = pca_2d(df, "f", 3).toPandas().sort_values("id")
    assert abs(np.corrcoef(got["pc1"], along)[0, 1]) > 0.999
    assert got["pc1"].var() > 100 * got["pc2"].var()


def test_kalman_smoothing_moves_towards_a_planted_signal(spark):
    from larkspur.operators.smoothing import kalman_by_series

    rng = np.random.default_rng(29)
    n = 400
    truth = np.cumsum(rng.normal(0, 0.1, n))
    obs = truth + rng.normal(0, 1.0, n)
    df = spark.createDataFrame([("s", i, float(v)) for i, v in enumerate(obs)], "k string, t int, y double")
    got = kalman_by_series(df, "k", "t", ["y"], [[1.0]], [0.1], [1.0]).toPandas().sort_values("t")
    raw_err = np.sqrt(np.mean((obs - truth) ** 2))
    smooth_err = np.sqrt(np.mean((got["y_s"].to_numpy() - truth) ** 2))
    assert smooth_err < 0.5 * raw_err


# ---------------------------------------------------------------- independence of partitioning and order


# ---------------------------------------------------------------- empty input


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    from larkspur.sources.tables import SCHEMAS, table_path

    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(folder, name))
    return folder


@pytest.fixture(scope="module")
def one_row_tables(data_dir, tmp_path_factory):
    from larkspur.sources.tables import SCHEMAS, table_path

    import pyarrow.parquet as pq

    folder = str(tmp_path_factory.mktemp("one-row-tables"))
    for name in SCHEMAS:
        first = pq.read_table(table_path(f"{data_dir}/sf0.001", name)).slice(0, 1)
        pq.write_table(first, table_path(folder, name))
    return folder


def _haversine_sum(g: pd.DataFrame) -> float:
    g = g.sort_values("seq")
    lat, lon = np.radians(g["lat"].to_numpy()), np.radians(g["lon"].to_numpy())
    if len(lat) < 2:
        return 0.0
    a = np.sin(np.diff(lat) / 2) ** 2 + np.cos(lat[:-1]) * np.cos(lat[1:]) * np.sin(np.diff(lon) / 2) ** 2
    return float(np.sum(2 * 6371000 * np.arcsin(np.sqrt(np.minimum(a, 1.0)))))


@pytest.mark.parametrize("folder", FOLDERS)
def test_track_distance_matches_pandas_lengths(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    points = pd.read_parquet(f"{path}/track_points.parquet")
    smoothed = tracks.smoothed_track_points_query(spark, path).toPandas()
    got = tracks.track_distance_query(spark, path).toPandas().set_index("track_id")
    assert set(got.index) == set(points["track_id"])
    for track, g in points.groupby("track_id"):
        assert got.loc[track, "distance_m"] == pytest.approx(_haversine_sum(g), rel=1e-9, abs=1e-6)
        s = smoothed[smoothed["track_id"] == track]
        assert got.loc[track, "smoothed_distance_m"] == pytest.approx(_haversine_sum(s), rel=1e-9, abs=1e-6)


def test_decision_grid_matches_numpy_naive_bayes(spark, data_dir):
    from larkspur.plans import colours

    path = f"{data_dir}/sf0.01"
    train = pd.read_parquet(f"{path}/colours.parquet")
    x = train[["R", "G", "B"]].to_numpy(dtype=float) / 255.0
    labels = sorted(train["Label"].unique())
    smoothing = 1e-9 * x.var(axis=0).max()
    stats = []
    for lab in labels:
        xs = x[train["Label"].to_numpy() == lab]
        stats.append((np.log(len(xs) / len(x)), xs.mean(axis=0), xs.var(axis=0) + smoothing))
    grid = colours.colour_decision_grid_query(spark, path).toPandas()
    q = grid[["red", "green", "blue"]].to_numpy(dtype=float)
    scores = np.stack(
        [prior - 0.5 * np.sum(np.log(2 * np.pi * var) + (q - mu) ** 2 / var, axis=1) for prior, mu, var in stats], axis=1
    )
    want = np.asarray(labels, dtype=object)[np.argmax(scores, axis=1)]
    assert len(grid) == 300 * 300
    assert (grid["prediction"].to_numpy() == want).all()


def _numpy_bayes_accuracy(train_x, train_y, valid_x, valid_y):
    labels = sorted(set(train_y))
    smoothing = 1e-9 * train_x.var(axis=0).max()
    scores = []
    for lab in labels:
        xs = train_x[train_y == lab]
        prior, mu, var = np.log(len(xs) / len(train_x)), xs.mean(axis=0), xs.var(axis=0) + smoothing
        scores.append(prior - 0.5 * np.sum(np.log(2 * np.pi * var) + (valid_x - mu) ** 2 / var, axis=1))
    predicted = np.asarray(labels, dtype=object)[np.argmax(np.stack(scores, axis=1), axis=1)]
    return float(np.mean(predicted == valid_y))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_naive_bayes_accuracy_matches_numpy(spark, data_dir, folder):
    from larkspur.plans import colours

    path = f"{data_dir}/{folder}"
    rows = colours.with_features(colours.colour_holdout_split(colours.read_colours(spark, path))).toPandas()
    train, valid = rows[rows["split"] == "train"], rows[rows["split"] == "valid"]
    got = {r.model: r.accuracy for r in colours.colour_naive_bayes_query(spark, path).collect()}
    for model, feats in (("bayes_rgb", ["r01", "g01", "b01"]), ("bayes_lab", ["lab_l", "lab_a", "lab_b"])):
        want = _numpy_bayes_accuracy(
            train[feats].to_numpy(float), train["Label"].to_numpy(), valid[feats].to_numpy(float), valid["Label"].to_numpy()
        )
        assert got[model] == pytest.approx(want, abs=1e-12), model


def test_weather_clusters_count_each_labelled_station_year_once(spark, data_dir):
    from larkspur.plans import weather

    path = f"{data_dir}/sf0.01"
    points = weather.weather_cluster_points_query(spark, path).toPandas()
    clusters = weather.weather_clusters_query(spark, path).toPandas()
    labelled = weather.weather_features_query(spark, path).where("city IS NOT NULL").toPandas()
    assert len(points) == len(labelled) and not points.duplicated(["station", "year"]).any()
    want = points.groupby(["city", "cluster"]).size().rename("n").reset_index()
    merged = clusters.merge(want, on=["city", "cluster"], how="outer", suffixes=("", "_w"))
    assert (merged["n"] == merged["n_w"]).all()
    assert clusters.groupby("city")["n"].sum().to_dict() == labelled.groupby("city").size().to_dict()


def test_colour_knn_matches_brute_force_on_the_grid(spark, data_dir):
    from larkspur.plans import colours

    path = f"{data_dir}/sf0.01"
    train = pd.read_parquet(f"{path}/colours.parquet")
    tx = train[["R", "G", "B"]].to_numpy(dtype=float) / 255.0
    ty = train["Label"].to_numpy()
    grid = colours.lab_grid(spark).toPandas()
    got = colours.colour_knn_query(spark, path).toPandas()
    merged = grid.merge(got, on=["lab_a", "lab_b"])
    assert len(merged) == 300 * 300
    q = merged[["red", "green", "blue"]].to_numpy(dtype=float)
    labels = sorted(set(ty))
    codes = np.array([labels.index(v) for v in ty])
    k = 21
    for start in range(0, len(q), 5000):
        block = q[start:start + 5000]
        d = np.sqrt(((block[:, None, :] - tx[None, :, :]) ** 2).sum(axis=2))
        order = np.lexsort((np.broadcast_to(codes, d.shape), d), axis=1)
        near = order[:, :k]
        nd = np.take_along_axis(d, near, axis=1)
        kth_tie = np.take_along_axis(d, order[:, k - 1:k + 1], axis=1)
        votes = np.zeros((len(block), len(labels)))
        exact = nd[:, :1] == 0
        with np.errstate(divide="ignore"):
            w = np.where(exact, (nd == 0).astype(float), 1.0 / nd)
        np.add.at(votes, (np.repeat(np.arange(len(block)), k), codes[near].ravel()), w.ravel())
        want = np.asarray(labels, dtype=object)[np.argmax(votes, axis=1)]
        have = merged["prediction"].to_numpy()[start:start + 5000]
        differ = have != want
        # Only a tie at the 21st distance may be broken either way.
        assert np.all(kth_tie[differ, 0] == kth_tie[differ, 1])


# ---------------------------------------------------------------- smoothing jobs, per series


def test_smoothed_track_job_uses_the_stated_model(spark, data_dir):
    from tests.helpers import kalman_smooth_numpy

    path = f"{data_dir}/odd"
    A = np.array([[1, 0, 5e-7, 34e-7], [0, 1, -49e-7, 9e-7], [0, 0, 1, 0], [0, 0, 0, 1]], dtype=float)
    Q, R = np.diag(np.square([1e-5, 1e-5, 2, 2])), np.diag(np.square([5e-5, 5e-5, 2, 2]))
    joined = tracks.track_compass_join_query(spark, path).toPandas().dropna(subset=["Bx", "By"])
    got = tracks.smoothed_track_points_query(spark, path).toPandas()
    assert len(got) == len(joined)
    for track, g in joined.groupby("track_id"):
        g = g.sort_values("seq")
        obs = g[["lat", "lon", "Bx", "By"]].to_numpy(dtype=float)
        want = kalman_smooth_numpy(obs, A, Q, R, obs[0], np.eye(4))[:, :2]
        mine = got[got["track_id"] == track].sort_values("seq")[["lat", "lon"]].to_numpy()
        assert np.allclose(mine, want, rtol=1e-12, atol=1e-12), track


# ---------------------------------------------------------------- weekday against weekend


def _pooled_t(a: np.ndarray, b: np.ndarray) -> float:
    sp = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
    return float((a.mean() - b.mean()) / np.sqrt(sp * (1 / len(a) + 1 / len(b))))


def _levene_median(a: np.ndarray, b: np.ndarray) -> float:
    za, zb = np.abs(a - np.median(a)), np.abs(b - np.median(b))
    z = np.concatenate([za, zb])
    n, k = len(z), 2
    between = len(za) * (za.mean() - z.mean()) ** 2 + len(zb) * (zb.mean() - z.mean()) ** 2
    within = ((za - za.mean()) ** 2).sum() + ((zb - zb.mean()) ** 2).sum()
    return float((between / (k - 1)) / (within / (n - k)))


def test_weekend_report_statistics_match_pandas(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    c = pd.read_parquet(f"{path}/comments.parquet", columns=["subreddit", "id", "created_utc"])
    c = c[c["subreddit"] == "northwoods"].copy()
    c["secs"] = pd.to_numeric(c["created_utc"], errors="coerce")
    c = c.dropna(subset=["secs"])
    c["date"] = pd.to_datetime(c["secs"].astype("int64"), unit="s", utc=True).dt.date
    c = c[pd.to_datetime(c["date"]).dt.year.isin([2012, 2013])]
    daily = c.groupby("date")["id"].nunique().rename("n").reset_index()
    daily["weekday"] = pd.to_datetime(daily["date"]).dt.weekday < 5
    wk, we = daily.loc[daily["weekday"], "n"].to_numpy(float), daily.loc[~daily["weekday"], "n"].to_numpy(float)
    iso = pd.to_datetime(daily["date"]).dt.isocalendar()
    weekly = daily.assign(y=iso["year"].to_numpy(), w=iso["week"].to_numpy()).groupby(["y", "w", "weekday"])["n"].mean().reset_index()
    wwk, wwe = weekly.loc[weekly["weekday"], "n"].to_numpy(float), weekly.loc[~weekly["weekday"], "n"].to_numpy(float)
    got = {r.test: r.statistic for r in comments.weekend_comment_tests_query(spark, path).collect()}
    assert got["initial_ttest"] == pytest.approx(_pooled_t(wk, we), rel=1e-9)
    assert got["weekly_ttest"] == pytest.approx(_pooled_t(wwk, wwe), rel=1e-9)
    assert got["initial_levene"] == pytest.approx(_levene_median(wk, we), rel=1e-9)
    assert got["transformed_levene"] == pytest.approx(_levene_median(np.sqrt(wk), np.sqrt(we)), rel=1e-9)
    assert got["weekly_levene"] == pytest.approx(_levene_median(wwk, wwe), rel=1e-9)
    u = sum((x > y) + 0.5 * (x == y) for x in wk for y in we)
    assert got["utest"] == pytest.approx(u, rel=1e-12)


def test_forest_predictions_are_seen_labels_and_beat_the_majority(spark, data_dir):
    from larkspur.plans import colours

    path = f"{data_dir}/sf0.01"
    split = colours.colour_holdout_split_query(spark, path).toPandas()
    seen = set(split.loc[split["split"] == "train", "Label"])
    got = colours.colour_forest_query(spark, path).toPandas()
    assert set(got["model"]) == {"forest_rgb", "forest_hsv"}
    assert set(got["prediction"]) <= seen
    majority = split.loc[split["split"] == "valid", "Label"].value_counts(normalize=True).max()
    for model, g in got.groupby("model"):
        assert len(g) == int((split["split"] == "valid").sum())
        assert (g["prediction"] == g["Label"]).mean() > majority + 0.1, model


def test_city_classifier_labels_every_unlabelled_station_year(spark, data_dir):
    from larkspur.plans import weather

    path = f"{data_dir}/sf0.01"
    feats = weather.weather_features_query(spark, path).toPandas()
    got = weather.weather_city_classifier_query(spark, path).toPandas()
    unlabelled = feats[feats["city"].isna()]
    assert len(got) == len(unlabelled) and not got.duplicated(["station", "year"]).any()
    assert set(zip(got["station"], got["year"])) == set(zip(unlabelled["station"], unlabelled["year"]))
    assert set(got["predicted_city"]) <= set(feats["city"].dropna())
