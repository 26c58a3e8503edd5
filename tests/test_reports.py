"""Wide tables, exports and approximate quartiles on small inputs with known answers."""

import re

import numpy as np
import pytest

from larkspur.operators.aggregates import approx_quartiles
from larkspur.plans import access_logs, comments, tracks, weather
from tests.helpers import duck


def test_small_groups_get_quartiles_of_nearest_rank(spark):
    rows = spark.range(1, 201).selectExpr("id AS size", "explode(sequence(0L, id - 1)) AS rank").selectExpr("size", "double(rank) AS rank")
    for r in approx_quartiles(rows, ["size"], ["rank"]).collect():
        assert r.n == r.size
        for p, rank in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert abs(rank - p * (r.size - 1)) <= max(0.5, 0.01 * r.size), (r.size, p, rank)


def test_months_become_columns(spark):
    monthly = spark.createDataFrame(
        [("A", "2012-01", 5, 2), ("A", "2012-03", 0, 0), ("B", "2012-03", 7, 1)], "station string, month string, total long, n long"
    )
    wide = weather.monthly_precipitation_pivot(monthly)
    assert wide.columns == ["station", "2012-01_total", "2012-01_n", "2012-03_total", "2012-03_n"]
    assert sorted(map(tuple, wide.collect())) == [("A", 5, 2, 0, 0), ("B", None, None, 7, 1)]
    assert weather.monthly_precipitation_pivot(monthly.limit(0)).collect() == []


def test_smoothed_tracks_as_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    points = tracks.smoothed_track_points_query(spark, folder).toPandas().sort_values(["track_id", "seq"])
    documents = {r.track_id: r for r in tracks.smoothed_track_export_query(spark, folder).collect()}
    assert set(documents) == set(points["track_id"])
    for track, mine in points.groupby("track_id"):
        found = re.findall(r'<trkpt lat="(-?\d+\.\d{7})" lon="(-?\d+\.\d{7})">', documents[track].document)
        assert documents[track].n_points == len(found) == len(mine)
        assert np.allclose(np.array(found, float), mine[["lat", "lon"]], rtol=0, atol=6e-8)


def test_visits_end_after_a_long_pause(spark):
    # Log lines made up for this test.
    line = '{} - - [{} +0100] "GET / HTTP/1.0" 200 10'
    times = ["01/Jan/2020:00:10:00", "01/Jan/2020:00:40:00", "01/Jan/2020:01:10:01", "01/Jan/2020:01:12:00", "31/Feb/2020:01:12:00"]
    lines = spark.createDataFrame([(line.format("a", t),) for t in times] + [("",), (None,)], "line string")
    found = access_logs.host_visits(lines).selectExpr("hostname", "unix_seconds(ended) - unix_seconds(started)", "requests", "bytes")
    assert sorted(map(tuple, found.collect())) == [("a", 119, 2, 20), ("a", 1800, 2, 20)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_newest_crawl_of_each_comment(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    newest = comments.comment_latest_query(spark, path)
    found = {tuple(r) for r in newest.collect()}
    assert found == set(duck(path).execute(comments.COMMENT_LATEST_SQL).fetchall())
    assert {tuple(r) for r in comments.comment_latest(newest).collect()} == found
