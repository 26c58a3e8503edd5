"""Large forests are fitted a few trees at a time."""

from __future__ import annotations

import numpy as np
import pytest

from larkspur.operators import forests
from larkspur.plans import colours


@pytest.fixture
def few_at_once(spark, monkeypatch):
    """Invented colours, and forests of ten trees fitted four at a time; yields the colours and the tables of votes."""
    votes = []

    def recorded(frame, name):
        found = written(frame, name)
        if name == "forest-votes":
            votes.append(found)
        return found

    written = colours.written
    monkeypatch.setattr(colours, "written", recorded)
    monkeypatch.setattr(colours, "_trees_at_once", lambda rows, trees: 4)
    monkeypatch.setattr(colours, "FIT_PARALLELISM", 2)
    monkeypatch.setattr(colours, "FOREST_TREES", 10)
    rows = [(200 + i, 3 * i, i, "red") for i in range(40)] + [(i, 2 * i, 200 + i, "blue") for i in range(40)]
    return spark.createDataFrame(rows, "R int, G int, B int, Label string"), votes


def test_more_training_rows_mean_fewer_trees_at_once():
    assert colours._trees_at_once(2_000, 200) == 200
    assert colours._trees_at_once(50_000, 200) == 20
    assert colours._trees_at_once(10_000_000, 200) == colours.FEWEST_TREES


def test_all_trees_vote_for_a_held_out_colour(few_at_once):
    table, votes = few_at_once
    got = colours.colour_forest(table, trees=10).toPandas()
    assert len(got) and (got.prediction == got.Label).all()
    # Two forests, each saved after eight trees and after the last two.
    assert sorted(round(sum(v.first()["_votes"])) for v in votes) == [8, 8, 10, 10]


def test_model_comparison_scores_forests_fitted_in_parts(few_at_once):
    table, votes = few_at_once
    accuracies, _ = colours.colour_models(table)
    got = {row.model: row.accuracy for row in accuracies.collect()}
    assert len(got) == 6 and got["forest_rgb"] == got["forest_hsv"] == 1.0
    assert len(votes) == 4


def test_grid_is_labelled_by_forests_fitted_in_parts(few_at_once):
    table, votes = few_at_once
    _, grids = colours.colour_models(table)
    cells = grids.where("model like 'forest%' and prediction in ('red', 'blue')").groupBy("model").count()
    assert {row["model"]: row["count"] for row in cells.collect()} == {"forest_rgb": 90_000, "forest_hsv": 90_000}
    assert len(votes) == 4


def test_forests_of_many_rows_leave_no_tree_on_the_driver(few_at_once, monkeypatch):
    from pyspark.ml.classification import RandomForestClassifier

    def fit(*_):
        raise AssertionError("MLlib keeps its trees on the driver")

    monkeypatch.setattr(RandomForestClassifier, "fit", fit)
    table, _ = few_at_once
    got = colours.colour_forest(table, trees=10).toPandas()
    assert len(got) and (got.prediction == got.Label).all()


def test_best_split_of_each_node_matches_trying_them_all():
    rng = np.random.default_rng(3)
    bins, label, node = rng.integers(0, 6, (200, 3)), rng.integers(0, 4, 200), rng.integers(0, 5, 200)
    weight = rng.integers(1, 4, 200).astype(float)

    def purity(rows):
        counts = np.bincount(label[rows], weight[rows])
        return (counts**2).sum() / counts.sum()

    feature, cut = forests._best_splits(bins, label, weight, node, 5, 3, rng)
    for at in range(5):
        inside = node == at
        scores = {
            (f, c): purity(inside & (bins[:, f] <= c)) + purity(inside & (bins[:, f] > c))
            for f in range(3)
            for c in range(bins[inside, f].min(), bins[inside, f].max())
        }
        assert scores[feature[at], cut[at]] == pytest.approx(max(scores.values()))
