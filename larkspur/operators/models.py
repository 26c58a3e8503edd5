"""Feature scaling, data splits and model fitting on array features.

Features travel as ``array<double>`` columns; they become MLlib vectors only
at the boundary of an MLlib estimator. Everything that needs the whole
training set (minima and maxima, means, covariance, cluster centres) is a
Spark aggregation whose small result - one number per feature or per class -
is the only thing that reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# ---------------------------------------------------------------- splits


def unit_hash(*cols, seed: int) -> F.Column:
    """A value in [0, 1) from a seeded 64-bit hash of the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)


def holdout_split(df: DataFrame, cols: Sequence[str], valid_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Adds ``split`` ('train' or 'valid') from a seeded hash of the row's values.

    Identical rows land on the same side, and the split does not depend on
    partitioning or row order.
    """
    return df.withColumn(
        "split", F.when(unit_hash(*cols, seed=seed) < valid_fraction, "valid").otherwise("train")
    )


# Largest label numbered by one window; larger labels are numbered by a
# range-partitioned sort spread over many tasks.
SPLIT_WINDOW_LIMIT = 5_000_000


def stratified_split(
    df: DataFrame, ids: Sequence[str], label: str, valid_fraction: float = 0.25, seed: int = 42
) -> DataFrame:
    """Adds ``split`` so that each label has round(n * fraction) validation rows.

    Rows are ordered within their label by a seeded hash of ``ids`` (then the
    ids themselves); the first round(n * fraction) are 'valid'. Label sizes
    are a partial aggregation; when the largest is at most
    ``SPLIT_WINDOW_LIMIT`` rows each label is numbered by a window, otherwise
    by a range-partitioned sort, so a label holding most rows is spread over
    many tasks. Both number rows in the same order.
    """
    from larkspur.operators.ranking import ordered_positions

    cols = df.columns
    keyed = df.withColumn("_h", unit_hash(*ids, seed=seed))
    order = [F.col("_h"), *[F.col(c) for c in ids]]
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n")).withColumnRenamed(label, "_lbl")
    sizes = sizes.checkpoint(eager=True)
    if (sizes.agg(F.max("_n")).first()[0] or 0) <= SPLIT_WINDOW_LIMIT:
        numbered = keyed.withColumn("_rn", F.row_number().over(Window.partitionBy(label).orderBy(*order)) - 1)
    else:
        numbered = ordered_positions(keyed, order, key=label, name="_rn")
    # One row per label: broadcast when the counted number of labels allows.
    small = sizes.count() <= SPLIT_WINDOW_LIMIT
    joined = numbered.join(F.broadcast(sizes) if small else sizes, numbered[label].eqNullSafe(sizes["_lbl"]))
    quota = F.floor(F.col("_n") * valid_fraction + 0.5)
    return joined.select(*cols, F.when(F.col("_rn") < quota, "valid").otherwise("train").alias("split"))


# Independent model fits (restarts, models on other features) submitted at once.
FIT_PARALLELISM = 4


# ---------------------------------------------------------------- scaling


def min_max_bounds(fit_rows: DataFrame, features: str, dim: int) -> DataFrame:
    """One row with arrays ``_lo`` and ``_hi``: each position's minimum and maximum."""
    return fit_rows.agg(
        F.array(*[F.min(F.col(features)[i]) for i in range(dim)]).alias("_lo"),
        F.array(*[F.max(F.col(features)[i]) for i in range(dim)]).alias("_hi"),
    )


def apply_min_max(df: DataFrame, bounds: DataFrame, features: str, out: str) -> DataFrame:
    """(x - min) / (max - min) per position, 0 where max = min; not clipped."""
    scaled = F.zip_with(
        F.zip_with(F.col(features), F.col("_lo"), lambda x, lo: F.struct(x.alias("x"), lo.alias("lo"))),
        F.col("_hi"),
        lambda s, hi: F.when(hi == s["lo"], F.lit(0.0)).otherwise((s["x"] - s["lo"]) / (hi - s["lo"])),
    )
    return df.crossJoin(F.broadcast(bounds)).withColumn(out, scaled).drop("_lo", "_hi")


def min_max_scale(df: DataFrame, features: str, dim: int, fit_rows: DataFrame | None = None, out: str = "scaled"):
    bounds = min_max_bounds(fit_rows if fit_rows is not None else df, features, dim)
    return apply_min_max(df, bounds, features, out)


# ---------------------------------------------------------------- PCA


def cross_products(df: DataFrame, features: str, dim: int) -> np.ndarray:
    """X'X over all rows, X being the features with a leading 1: row count, sums and products in one pass.

    Each task adds up its own rows; only sums per cell of the matrix are
    shuffled and returned.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            rows = np.ones((len(batch), dim + 1))
            rows[:, 1:] = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    cells = df.select(features).mapInArrow(add_up, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    found = cells.toArrow()
    return np.bincount(found["cell"].to_numpy(), found["total"].to_numpy(), (dim + 1) ** 2).reshape(dim + 1, dim + 1)


def pca_2d(df: DataFrame, features: str, dim: int) -> DataFrame:
    """Centred scores on the first two principal components (pc1, pc2).

    ``features`` is an array of ``dim`` numbers of similar scale, without
    nulls. It is read once for the fit and once for the scores. The
    eigenvectors come from the small covariance matrix, and each component's
    largest-magnitude loading is made positive. A single row scores 0.
    """
    products = cross_products(df, features, dim)
    n = products[0, 0]
    means = products[0, 1:] / max(n, 1)
    keep = [c for c in df.columns if c != features]
    if n < 2:
        return df.select(*keep, F.lit(0.0).alias("pc1"), F.lit(0.0).alias("pc2"))
    _, vectors = np.linalg.eigh(products[1:, 1:] / n - np.outer(means, means))
    scores = []
    for loading in vectors.T[::-1][:2]:
        loading = loading * np.sign(loading[np.argmax(np.abs(loading))])
        parts = F.zip_with(features, F.array(*map(F.lit, loading.tolist())), lambda x, w: x * w)
        scores.append(F.aggregate(parts, F.lit(-float(means @ loading)), lambda total, x: total + x))
    scores += [F.lit(0.0)] * (2 - len(scores))
    return df.select(*keep, scores[0].alias("pc1"), scores[1].alias("pc2"))


# ---------------------------------------------------------------- k-means

# Iterations always end by themselves, as the total distance falls with every
# change of the clusters; MLlib asks for a number all the same.
UNTIL_SETTLED = 1_000_000


def kmeans_best_of(df: DataFrame, features: str, k: int = 9, restarts: int = 10, seed: int = 42):
    """k-means with several seeded restarts, keeping the lowest total squared distance.

    Every restart runs until its centres no longer move, so each row is
    nearest to the mean of its own cluster.

    Returns ``df`` with an int ``cluster`` column.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    # Every restart reads the points again, so they are materialised once in
    # the checkpoint folder instead of recomputing the input for each fit.
    vec = df.withColumn("_v", array_to_vector(features)).checkpoint(eager=True)
    # MLlib needs at least k distinct points; with fewer, each distinct point is its own cluster.
    distinct_points = df.select(features).distinct().limit(k).count()
    if distinct_points == 0:
        return df.withColumn("cluster", F.lit(None).cast("int"))
    k = min(k, distinct_points)
    if k == 1:
        return df.withColumn("cluster", F.lit(0))
    def fit(r: int):
        model = KMeans(k=k, seed=seed + r, featuresCol="_v", predictionCol="cluster", maxIter=UNTIL_SETTLED, tol=1e-12).fit(
            vec
        )
        return model.summary.trainingCost, r, model

    # The restarts are independent jobs; a few run at once from driver
    # threads, as MLlib's tuning classes do. The lowest cost wins, the
    # earliest restart on ties.
    with ThreadPoolExecutor(max_workers=min(restarts, FIT_PARALLELISM)) as pool:
        results = list(pool.map(fit, range(restarts)))
    _, _, best_model = min(results, key=lambda t: (t[0], t[1]))
    return best_model.transform(vec).drop("_v").withColumn("cluster", F.col("cluster").cast("int"))


# ---------------------------------------------------------------- Gaussian naive Bayes


def gaussian_nb_fit(train: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Per-label prior, means and population variances, with variance smoothing.

    Every variance gets 1e-9 times the largest single-feature variance over all
    training rows. Returns one row per label: label, _log_prior, _mu array,
    _var array.
    """
    feats = list(features)
    total = train.agg(
        F.count(F.lit(1)).alias("_n_all"),
        F.greatest(*[F.var_pop(c) for c in feats]).alias("_vmax"),
    )
    per = train.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"),
        F.array(*[F.avg(c) for c in feats]).alias("_mu"),
        F.array(*[F.var_pop(c) for c in feats]).alias("_var0"),
    )
    model = per.crossJoin(F.broadcast(total))
    return model.select(
        F.col(label).alias("_label"),
        F.log(F.col("_n") / F.col("_n_all")).alias("_log_prior"),
        "_mu",
        F.transform("_var0", lambda v: v + 1e-9 * F.col("_vmax")).alias("_var"),
    )


def gaussian_nb_classify(df: DataFrame, model: DataFrame, features: Sequence[str], out: str = "prediction") -> DataFrame:
    """Adds the label maximising log prior plus the summed normal log densities.

    The fitted model has one small row per class; it is gathered into one
    array and broadcast, so scoring is a projection with no shuffle. Ties go
    to the alphabetically first label.
    """
    feats = list(features)
    n_classes_cols = model.select(
        F.struct("_label", "_log_prior", "_mu", "_var").alias("_m")
    ).agg(F.collect_list("_m").alias("_models"))
    x = F.array(*[F.col(c).cast("double") for c in feats])

    def loglik(m):
        terms = F.zip_with(
            F.zip_with(F.col("_x"), m["_mu"], lambda a, mu: F.struct(a.alias("a"), mu.alias("mu"))),
            m["_var"],
            lambda s, v: -0.5 * F.log(2 * math.pi * v) - F.pow(s["a"] - s["mu"], 2) / (2 * v),
        )
        return m["_log_prior"] + F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)

    scored = df.withColumn("_x", x).crossJoin(F.broadcast(n_classes_cols))
    scores = F.transform(F.col("_models"), lambda m: F.struct(loglik(m).alias("score"), m["_label"].alias("label")))
    best = F.aggregate(
        scores,
        F.struct(F.lit(float("-inf")).alias("score"), F.lit(None).cast("string").alias("label")),
        lambda acc, c: F.when(
            acc["label"].isNull()
            | (c["score"] > acc["score"])
            | ((c["score"] == acc["score"]) & (c["label"] < acc["label"])),
            c,
        ).otherwise(acc),
    )
    return scored.withColumn(out, best["label"]).drop("_x", "_models")


# ---------------------------------------------------------------- random Fourier features


def random_fourier_features(df: DataFrame, features: str, dim: int, gamma_col: str, n_components: int, seed: int, out: str):
    """Map ``features`` to cos(xW + b) * sqrt(2/D), approximating an RBF kernel exp(-gamma |x-y|^2).

    ``gamma_col`` holds gamma on every row (one value for the whole fit). The
    projection matrix is drawn once from the seed and shipped with the
    function (dim x D doubles); batches are transformed with NumPy.
    """
    rng = np.random.default_rng(seed)
    w0 = rng.standard_normal((dim, n_components))
    b = rng.uniform(0, 2 * math.pi, n_components)
    scale = math.sqrt(2.0 / n_components)

    @F.pandas_udf("array<double>")
    def rff(xs: pd.Series, gammas: pd.Series) -> pd.Series:
        if len(xs) == 0:
            return pd.Series([], dtype=object)
        x = np.vstack([np.asarray(v, dtype=np.float64) for v in xs])
        g = float(gammas.iloc[0])
        z = np.cos(x @ (w0 * math.sqrt(2.0 * g)) + b) * scale
        return pd.Series(list(z))

    return df.withColumn(out, rff(F.col(features), F.col(gamma_col)))


def hinge_fit(rows: DataFrame, features: str, label: str, classes: Sequence[str], c_param: float) -> np.ndarray:
    """Support-vector weights (one row per class, the last column is the offset), each class against the rest.

    Minimises |w|^2 / 2 + C * sum(max(0, 1 - y w.x)^2) by Newton's method. One
    Spark job per step sums, over the rows inside each class's margin, the
    products of their features; their size depends on the classes and features
    alone. A step that would raise the loss is halved. A class is done once its
    weights no longer move, which takes about ten steps whatever the row count.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    first = rows.select(features).first()
    if first is None:
        return np.zeros((len(classes), 1))
    width = len(first[0]) + 1
    trial = np.zeros((len(classes), width))
    best, lowest = trial.copy(), np.full(len(classes), np.inf)
    open_classes = list(range(len(classes)))

    while open_classes:
        asked = [(k, classes[k], trial[k].copy()) for k in open_classes]

        def margins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = {k: np.zeros((width + 1, width)) for k, _, _ in asked}
            losses = dict.fromkeys(sums, 0.0)
            for batch in batches:
                if batch.empty:
                    continue
                x = np.column_stack([np.stack(batch[features].to_numpy()), np.ones(len(batch))])
                for k, name, w in asked:
                    y = np.where(batch[label].to_numpy() == name, 1.0, -1.0)
                    slack = 1.0 - y * (x @ w)
                    inside = slack > 0
                    near = x[inside]
                    sums[k][:width] += near.T @ near
                    sums[k][width] += near.T @ y[inside]
                    losses[k] += float(slack[inside] @ slack[inside])
            yield pd.DataFrame({"k": list(sums), "sums": [np.append(s.ravel(), losses[k]) for k, s in sums.items()]})

        parts = rows.select(features, label).mapInPandas(margins, "k int, sums array<double>")
        found = parts.groupBy("k").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).collect()
        for k, total in found:
            total = total.toArray()
            products, loss = total[:-1].reshape(width + 1, width), total[-1]
            height = trial[k] @ trial[k] / 2 + c_param * loss
            if height <= lowest[k]:
                best[k], lowest[k] = trial[k], height
                trial[k] = np.linalg.solve(np.eye(width) / (2 * c_param) + products[:width], products[width])
            else:
                trial[k] = (best[k] + trial[k]) / 2
            if np.abs(trial[k] - best[k]).max() <= 1e-7 * max(np.abs(best[k]).max(), 1e-3):
                open_classes.remove(k)
    return best


def hinge_classify(df: DataFrame, features: str, classes: Sequence[str], weights: np.ndarray, out: str) -> DataFrame:
    """Adds the class whose weights score highest; of equal scores the first class."""
    names = np.array(classes, dtype=object)

    @F.pandas_udf("string")
    def classify(xs: pd.Series) -> pd.Series:
        if len(xs) == 0:
            return pd.Series([], dtype=object)
        return pd.Series(names[(np.stack(xs.to_numpy()) @ weights[:, :-1].T + weights[:, -1]).argmax(axis=1)])

    return df.withColumn(out, classify(F.col(features)))
