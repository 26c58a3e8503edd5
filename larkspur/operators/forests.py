"""Random forests for long tables, grown on the executors.

Features are cut into at most ``BINS`` bins each, as in MLlib's trees. A table
then comes down to how often each label occurs in each combination of bins,
and trees are grown from these counts, so neither a tree nor the training rows
ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32


def bin_edges(points: DataFrame, feats: Sequence[str]) -> list[list[float]]:
    """At most ``BINS - 1`` edges per feature, each halfway between two neighbouring values.

    They lie near the quantiles; a feature with few values has an edge between any two.
    """
    quantiles = points.approxQuantile(list(feats), [i / BINS for i in range(1, BINS)], 0.001)
    tops = []
    for feat, found in zip(feats, quantiles, strict=True):
        values = [row[0] for row in points.select(feat).distinct().limit(BINS + 1).collect()]
        tops.append(sorted(set(values if len(values) <= BINS else found)))
    below = iter(
        points.agg(
            *[F.max(F.when(F.col(feat) < top, F.col(feat))) for feat, found in zip(feats, tops, strict=True) for top in found]
        ).first()
    )
    return [[(low + top) / 2 for top in found if (low := next(below)) is not None] for found in tops]


def binned(rows: DataFrame, feats: Sequence[str], edges: list[list[float]]) -> DataFrame:
    """Replaces each feature by the number of edges below it."""

    def below(feat: str, found: list[float]) -> F.Column:
        return F.size(F.filter(F.array(*map(F.lit, found)).cast("array<double>"), lambda edge: edge < F.col(feat)))

    return rows.withColumns({feat: below(feat, found) for feat, found in zip(feats, edges, strict=True)})


def _running(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Running totals that start again with each group of adjacent rows."""
    total = np.cumsum(values)
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    return total - np.repeat(total[first] - values[first], np.diff(np.r_[first, len(group)]))


def _best_splits(bins, label, weight, node, nodes: int, tried: int, rng) -> tuple[np.ndarray, np.ndarray]:
    """For every node the feature whose split lowers the Gini impurity most (-1: none does) and the last bin on the left.

    Each node looks at ``tried`` features chosen at random. With n rows of
    which n_k have label k, a side counts for sum(n_k^2) / n, and the best split
    has the largest total.
    """
    size = np.bincount(node, weight, nodes)
    kind = np.unique(node * (label.max() + 1) + label, return_inverse=True)[1]
    alike = np.bincount(kind, weight)[kind]
    squares = np.bincount(node, weight * alike, nodes)
    best = squares / np.maximum(size, 1) * (1 + 1e-12)
    feature, cut = np.full(nodes, -1), np.zeros(nodes, dtype=np.int64)
    looked_at = rng.random((nodes, bins.shape[1])).argsort(axis=1) < tried
    mixed = alike < size[node]
    for f in range(bins.shape[1]):
        rows = np.flatnonzero(mixed & looked_at[node, f])
        if not len(rows):
            continue
        rows = rows[np.argsort(kind[rows] * BINS + bins[rows, f])]
        w = weight[rows]
        added = w * (2 * _running(w, kind[rows]) - w)  # to the left side's sum of squares
        at = node[rows] * BINS + bins[rows, f]
        order = np.argsort(at, kind="stable")
        rows, w, at = rows[order], w[order], at[order]
        n = node[rows]
        left, left_squares, shared = _running(w, n), _running(added[order], n), _running(w * alike[rows], n)
        ends = np.flatnonzero(np.r_[at[1:] != at[:-1], True] & (left < size[n]))
        n, left, left_squares = n[ends], left[ends], left_squares[ends]
        right_squares = squares[n] - 2 * shared[ends] + left_squares
        score = left_squares / left + right_squares / (size[n] - left)
        top = np.zeros(nodes)
        np.maximum.at(top, n, score)
        chosen = (score == top[n]) & (score > best[n])
        feature[n[chosen]], cut[n[chosen]] = f, at[ends][chosen] % BINS
        best = np.maximum(best, top)
    return feature, cut


def _tree_votes(bins, label, count, asked, labels: int, depth: int, tried: int, rng) -> np.ndarray:
    """One tree's vote for each asked combination of bins: the label shares of its leaf."""
    weight = rng.poisson(count).astype(float)  # how often rows drawn with replacement fall here
    bins, label, weight = bins[weight > 0], label[weight > 0], weight[weight > 0]
    node, leaf, nodes = np.zeros(len(label), dtype=np.int64), np.zeros(len(asked), dtype=np.int64), 1
    growing = np.arange(len(label))
    for _ in range(depth):
        if not len(growing):
            break
        feature, cut = _best_splits(bins[growing], label[growing], weight[growing], node[growing], nodes, tried, rng)
        right = nodes + np.cumsum(feature >= 0) - 1

        def descend(rows, at, feature=feature, cut=cut, right=right):
            over = (feature[at] >= 0) & (rows[np.arange(len(at)), feature[at]] > cut[at])
            return np.where(over, right[at], at)

        growing = growing[feature[node[growing]] >= 0]
        node[growing], leaf = descend(bins[growing], node[growing]), descend(asked, leaf)
        nodes += int((feature >= 0).sum())
    votes = np.bincount(node * labels + label, weight, nodes * labels).reshape(nodes, labels)
    return (votes / np.maximum(votes.sum(axis=1, keepdims=True), 1))[leaf]


def forest_votes(
    cells: DataFrame, feats: Sequence[str], labels: int, groups: Sequence[range], depth: int, seed: int
) -> DataFrame:
    """The votes of several groups of trees, each grown by one task, for every asked combination of bins.

    ``cells`` has the binned features, ``label`` (a number) and ``count``: the
    training rows there, or 0 and no label where votes are asked for. Bins
    bound its length, not the rows behind it. Each tree looks at the square
    root of the number of features in a node. Returns the features and
    ``votes``, one number per label; each tree gives one vote in all.
    """
    feats, tried = list(feats), math.ceil(math.sqrt(len(feats)))
    bounds = [(trees.start, trees.stop) for trees in groups]

    def grow(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([*feats, "label"])  # the same trees whatever the order of arrival
        known, asked = rows[rows["count"] > 0], rows.loc[rows["count"] == 0, feats]
        bins, label, count = known[feats].to_numpy("int64"), known["label"].to_numpy("int64"), known["count"].to_numpy()
        votes = np.zeros((len(asked), labels))
        for tree in range(*bounds[key[0]]):
            rng = np.random.default_rng([seed, tree])
            votes += _tree_votes(bins, label, count, asked.to_numpy("int64"), labels, depth, tried, rng)
        return asked.assign(votes=list(votes))

    every = cells.sparkSession.range(len(groups)).withColumnRenamed("id", "group").crossJoin(cells)
    schema = ", ".join([*(f"`{feat}` int" for feat in feats), "votes array<double>"])
    grown = every.groupBy("group").applyInPandas(grow, schema)
    return grown.groupBy(*feats).agg(F.array(*[F.sum(F.col("votes")[i]) for i in range(labels)]).alias("votes"))
