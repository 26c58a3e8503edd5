"""Every file that a job writes, read back."""

import glob
import re

import pytest
from pyspark.errors import AnalysisException

from larkspur.plans import colours, comments, pages, searches, tracks, weather
from larkspur.sources.tables import read_table


def lines(path):
    """The lines of all part files, in the order of the parts."""
    return [line for part in sorted(glob.glob(f"{path}/part-*")) for line in open(part).read().splitlines()]


def test_sorted_csv_outputs(spark, tmp_path):
    averages = spark.createDataFrame([("b", 2.0), ("c", 1.0), ("a", 2.0)], "subreddit string, average_score double")
    comments.write_subreddit_averages(averages, f"{tmp_path}/name", f"{tmp_path}/score")
    assert lines(f"{tmp_path}/name") == ["a,2.0", "b,2.0", "c,1.0"]
    assert lines(f"{tmp_path}/score") == ["a,2.0", "b,2.0", "c,1.0"]
    counts = spark.createDataFrame([("x", 1), ("y", 9), ("a", 1)], "word string, count long")
    comments.write_word_count(counts, f"{tmp_path}/words")
    assert lines(f"{tmp_path}/words") == ["y,9", "a,1", "x,1"]
    top = spark.createDataFrame([("h2", "B", 1), ("h1", "Z", 5), ("h1", "A", 5)], "hour string, title string, views long")
    pages.write_top_pages(top, f"{tmp_path}/top")
    assert lines(f"{tmp_path}/top") == ["h1,A,5", "h1,Z,5", "h2,B,1"]
    buckets = spark.createDataFrame([(2, 1), (1, 7)], "bucket int, n long")
    searches.write_search_buckets(buckets, f"{tmp_path}/buckets")
    assert sorted(lines(f"{tmp_path}/buckets")) == ["1,7", "2,1"]


def test_json_and_text_outputs(spark, tmp_path):
    best = spark.createDataFrame([("a", 1.5), ("é", None)], "author string, relative double")
    comments.write_best_relative(best, f"{tmp_path}/best")
    assert spark.read.schema(best.schema).json(f"{tmp_path}/best").exceptAll(best).count() == 0
    clean = spark.createDataFrame([("S1", "20120101", 3.5)], "station string, date string, tmax double")
    weather.write_clean(clean, f"{tmp_path}/clean")
    assert glob.glob(f"{tmp_path}/clean/*.json.gz")
    assert spark.read.schema(clean.schema).json(f"{tmp_path}/clean").collect() == clean.collect()
    cities = spark.createDataFrame([("S2", 2011, "Oslo"), ("S1", 2012, "Rome")], "station string, year int, predicted_city string")
    weather.write_predictions(cities, f"{tmp_path}/cities")
    assert lines(f"{tmp_path}/cities") == ["Rome", "Oslo"]


def test_monthly_outputs(spark, tmp_path):
    rows = [("S2", "2012-02", 5, 1), ("S1", "2012-01", 3, 2), ("S1", "2012-02", 4, 2)]
    monthly = spark.createDataFrame(rows, "station string, month string, total long, n long")
    weather.store_monthly(monthly, f"{tmp_path}/monthly")
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/monthly").collect())) == sorted(rows)
    weather.write_monthly_pivot(monthly, f"{tmp_path}/wide")
    wide = spark.read.csv(f"{tmp_path}/wide", header=True)
    assert wide.columns == ["station", "2012-01", "2012-02"]
    assert sorted(map(tuple, wide.collect())) == [("S1", "3", "4"), ("S2", None, "5")]


def test_smoothed_tracks_become_files(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    points, phone = (read_table(spark, folder, name) for name in ("track_points", "phone_readings"))
    report = tracks.report_track_distances(points, phone, f"{tmp_path}/gpx").collect()
    assert report and all(re.fullmatch(r"\d+\.\d\d", r.distance_m) and re.fullmatch(r"\d+\.\d\d", r.smoothed_distance_m) for r in report)
    smoothed = {}
    for row in tracks.smoothed_track_points(points, phone).orderBy("track_id", "seq").collect():
        smoothed.setdefault(row.track_id, []).append((row.lat, row.lon))
    files = {int(path.split("track_id=")[1].split("/")[0]): open(path).read() for path in glob.glob(f"{tmp_path}/gpx/track_id=*/part-*")}
    assert sorted(files) == sorted(smoothed)
    for track, text in files.items():
        found = re.findall(r'<trkpt lat="(-?\d+\.\d{7})" lon="(-?\d+\.\d{7})">', text)
        assert [tuple(map(float, p)) for p in found] == [pytest.approx(p, abs=1e-7) for p in smoothed[track]]


def test_colour_models_are_fitted_once_for_both_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(colours, "FOREST_TREES", 3)
    rows = [(r, g, b, "red" if r > g else "green") for r in range(0, 250, 40) for g in range(10, 250, 40) for b in (0, 90)]
    made = spark.createDataFrame(rows, "R int, G int, B int, Label string")
    colours.write_colour_models(made, f"{tmp_path}/accuracy", f"{tmp_path}/grid")
    accuracy = {r.model: float(r.accuracy) for r in spark.read.csv(f"{tmp_path}/accuracy", header=True).collect()}
    assert len(accuracy) == 6 and all(share > 0.6 for share in accuracy.values())
    cells = {r["model"]: r["count"] for r in spark.read.parquet(f"{tmp_path}/grid").groupBy("model").count().collect()}
    assert cells == dict.fromkeys(accuracy, colours.lab_grid(spark).count())


def test_files_already_there_are_left_alone(spark, tmp_path):
    counts = spark.createDataFrame([("x", 1)], "word string, count long")
    comments.write_word_count(counts, f"{tmp_path}/words")
    with pytest.raises(AnalysisException):
        comments.write_word_count(counts.limit(0), f"{tmp_path}/words")
    assert lines(f"{tmp_path}/words") == ["x,1"]


def test_suspect_temperatures_lie_apart(spark, tmp_path):
    # Four stations within a few kilometres, one of them far too warm, and one alone.
    stations = [(f"S{i}", 100.0, 50.0 + i / 100, 8.0) for i in range(4)] + [("far", 100.0, -50.0, 8.0)]
    stations = spark.createDataFrame(stations, "station string, avg_tmax double, latitude double, longitude double")
    rows = [(f"S{i}", "20130101", "TMAX", 400 if i == 2 else 110 + i, None) for i in range(4)]
    rows += [rows[0], ("far", "20130101", "TMAX", 900, None), ("S2", "20130102", "TMAX", 400, None), ("S1", "20130102", "TMAX", 90, "X")]
    obs = spark.createDataFrame(rows, "station string, date string, observation string, value int, qflag string")
    weather.write_checked_temperatures(weather.temperature_neighbour_check(obs, stations), str(tmp_path / "checked"))
    suspect = spark.read.parquet(str(tmp_path / "checked/suspect")).collect()
    assert [tuple(row) for row in suspect] == [("S2", "20130101", 40.0, 3, 28.7, True)]
    accepted = {(r.station, r.date): (r.neighbours, r.difference) for r in spark.read.parquet(str(tmp_path / "checked/accepted")).collect()}
    assert accepted[("far", "20130101")] == accepted[("S2", "20130102")] == (0, None)
    assert accepted[("S0", "20130101")] == (3, 0.1) and len(accepted) == 5
