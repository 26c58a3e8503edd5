"""Results that must hold whatever the size of the input, on rows made up here."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from larkspur.operators import models, smoothing
from larkspur.plans.access_logs import parse_access_log
from larkspur.plans.searches import search_ab_report
from larkspur.streaming import jobs

LINE = 'host.example - - [01/Jul/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 62'


def test_access_lines_match_whole(spark):
    lines = [LINE, *(LINE + end for end in ("\r", "\n", "\u0085", " ", "x")), " " + LINE]
    found = parse_access_log(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [tuple(row) for row in found] == [("host.example", 62)]


def test_every_row_is_nearest_to_its_own_centre(spark):
    points = np.random.default_rng(3).normal(size=(20_000, 2))
    rows = spark.createDataFrame([(p.tolist(),) for p in points], "features array<double>")
    found = models.kmeans_best_of(rows, "features", k=9, restarts=1).toPandas()
    at, own = np.array(found["features"].tolist()), found["cluster"].to_numpy()
    centres = np.stack([at[own == k].mean(0) for k in range(9)])
    distance = ((at[:, None] - centres) ** 2).sum(-1)
    assert (distance[np.arange(len(at)), own] <= distance.min(1) + 1e-9).all()


def test_search_report_has_four_rows_without_instructors(spark):
    rows = spark.createDataFrame([(i, False, 1, i % 3) for i in range(40)], "uid long, is_instructor boolean, login_count long, search_count long")
    found = {row.test: row.statistic for row in search_ab_report(rows).collect()}
    assert len(found) == 4 and found["instructors_used"] is None and found["all_users_used"] is not None


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    batch = lambda *rows: spark.createDataFrame(rows, "hour_file string, language string, title string, views long, bytes long")
    first = batch(("pagecounts-20160801-000000", "en", "A", 5, 1), ("pagecounts-20160801-000000", "en", "B", 5, 1))
    second = batch(("pagecounts-20160801-000000", "en", "C", 4, 1), ("pagecounts-20160801-010000", "en", "D", 1, 1))
    store = jobs._store_leaders(str(tmp_path / "table"))
    for rows, number in ((first, 0), (second, 1), (second, 1), (first, 0)):
        store(rows, number)
    found = jobs.read_top_page_table(spark, str(tmp_path / "table")).select(F.col("title"), "views")
    assert sorted(map(tuple, found.collect())) == [("A", 5), ("B", 5), ("D", 1)]


def test_support_vectors_part_a_ring_from_its_middle(spark):
    rng = np.random.default_rng(8)
    angle, ring = rng.uniform(0, 2 * np.pi, 900), np.arange(900) % 3
    points = (np.stack([np.cos(angle), np.sin(angle)], 1) * (0.1 + ring[:, None])).tolist()
    rows = spark.createDataFrame([(p, "abc"[r], 1.0) for p, r in zip(points, ring.tolist())], "x array<double>, name string, gamma double")
    mapped = models.random_fourier_features(rows, "x", 2, "gamma", 60, 1, "z").checkpoint()
    weights = models.hinge_fit(mapped, "z", "name", ["a", "b", "c"], 5.0)
    found = models.hinge_classify(mapped, "z", ["a", "b", "c"], weights, "found").toPandas()
    assert (found["found"] == found["name"]).mean() > 0.97

    # At the minimum the loss has no slope.
    z = np.column_stack([np.stack(found["z"].to_numpy()), np.ones(900)])
    for k, name in enumerate("abc"):
        y = np.where(found["name"] == name, 1.0, -1.0)
        slack = np.maximum(0, 1 - y * (z @ weights[k]))
        assert np.abs(weights[k] - 10.0 * z.T @ (y * slack)).max() < 1e-3


def test_smoothing_windows_hold_the_nearest_points():
    rng = np.random.default_rng(2)
    for n, k in ((1, 1), (2, 2), (50, 2), (400, 37), (400, 400)):
        xs = np.sort(np.round(rng.normal(size=n), 1))  # many repeated places
        left = smoothing._neighbour_windows(xs, k)
        assert (left >= 0).all() and (left + k <= n).all() and (np.diff(left) >= 0).all()
        for x, first in zip(xs, left):
            assert np.sort(abs(xs[first : first + k] - x)).tolist() == np.sort(abs(xs - x))[:k].tolist()
