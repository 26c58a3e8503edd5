"""Exact k-nearest-neighbour classification.

Training copies are first reduced to distinct coordinates with a count, then
one of two exact plans runs, chosen by that counted size:

* At most ``BROADCAST_POINT_LIMIT`` distinct training points: they are
  broadcast once per executor and every Arrow batch of queries is scored with
  numpy (distances to all points, the k nearest by partial sort, the weighted
  vote). Queries are never shuffled; the cost per query is bounded by the
  limit.
* Above it, both sides are reduced to distinct coordinates, training points
  are placed in cubic cells, and each query is compared with the points in
  its own and the adjacent cells (3^d cells). A query is settled
at this cell size when its k-th nearest candidate lies within one cell edge:
every point that close is inside the adjacent cells, so the candidates hold
the true k nearest. Unsettled queries retry with cells sqrt(2) times as
large, skipping sizes narrower than their known bound on the k-th distance
and dropping candidates beyond it; the last size covers the whole feature
range, so every query is settled. (The
block in fact covers one edge plus the query's distance to its own cell wall,
which settles more queries per level.) Work
per level is a merge join on the cell key plus a window per query over its
candidates.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of distinct training points that is broadcast. These pass
# through the driver, under 1 MB at three features, and each query costs at
# most this many distance evaluations. More points stay on the executors.
BROADCAST_POINT_LIMIT = 20_000

# Query rows scored at once against all broadcast points (bounds the distance
# matrix held by one task to this many rows times the point count).
_BATCH_CELLS = 4_000_000


def knn_classify(
    train: DataFrame,
    queries: DataFrame,
    features: Sequence[str],
    label: str,
    k: int,
    out: str = "prediction",
    first_cells: int = 16,
    broadcast_limit: int = BROADCAST_POINT_LIMIT,
) -> DataFrame:
    """Label every query row by a 1/distance-weighted vote of its k nearest training rows.

    Training copies count as separate neighbours. When any neighbour is at
    distance 0, only those at distance 0 vote, equally. The label with the
    largest total weight wins; ties go to the alphabetically first label.
    ``queries`` keeps its columns and gains ``out``.
    """
    feats = list(features)
    d = len(feats)
    tq = [F.col(c).cast("double").alias(f"_t{i}") for i, c in enumerate(feats)]
    pts = train.select(*tq, F.col(label).alias("_lab")).groupBy(*[f"_t{i}" for i in range(d)], "_lab").agg(
        F.count(F.lit(1)).alias("_cnt")
    )
    pts = pts.where(F.col("_lab").isNotNull())
    for i in range(d):
        pts = pts.where(F.col(f"_t{i}").isNotNull() & ~F.isnan(f"_t{i}"))
    pts = pts.checkpoint(eager=True)
    n_points = pts.count()
    if n_points <= broadcast_limit:
        return _knn_broadcast(pts, queries, feats, k, out)
    return _knn_cells(pts, queries, feats, k, out, first_cells)


def _knn_broadcast(pts: DataFrame, queries: DataFrame, feats: list[str], k: int, out: str) -> DataFrame:
    """Scores each batch of queries against all (counted, small) training points with numpy."""
    d = len(feats)
    local = pts.toPandas()
    labels = sorted(local["_lab"].unique())
    coords = local[[f"_t{i}" for i in range(d)]].to_numpy(dtype=np.float64)
    codes = local["_lab"].map({lab: j for j, lab in enumerate(labels)}).to_numpy(dtype=np.int64)
    counts = local["_cnt"].to_numpy(dtype=np.int64)
    shared = queries.sparkSession.sparkContext.broadcast((coords, codes, counts, labels))
    schema = T.StructType(queries.schema.fields + [T.StructField(out, T.StringType())])

    def score(batches):
        t_xy, t_code, t_cnt, names = shared.value
        m = len(t_cnt)
        take_n = min(k, m)
        step = max(1, _BATCH_CELLS // max(m, 1))
        for pdf in batches:
            if m == 0:
                yield pdf.assign(**{out: None})
                continue
            q = pdf[feats].to_numpy(dtype=np.float64, na_value=np.nan)
            pred = np.full(len(pdf), None, dtype=object)
            ok = ~np.isnan(q).any(axis=1)
            rows = np.flatnonzero(ok)
            for start in range(0, len(rows), step):
                part = rows[start : start + step]
                pred[part] = _vote(q[part], t_xy, t_code, t_cnt, names, k, take_n)
            yield pdf.assign(**{out: pred})

    return queries.mapInPandas(score, schema)


def _vote(q, t_xy, t_code, t_cnt, names, k, take_n):
    """Weighted k-nearest vote for a block of queries against all training points."""
    diff = q[:, None, :] - t_xy[None, :, :]
    dist = np.sqrt(np.einsum("qmd,qmd->qm", diff, diff))
    if take_n < dist.shape[1]:
        near = np.argpartition(dist, take_n - 1, axis=1)[:, :take_n]
    else:
        near = np.broadcast_to(np.arange(dist.shape[1]), (len(q), dist.shape[1]))
    nd = np.take_along_axis(dist, near, axis=1)
    nc = t_code[near]
    order = np.lexsort((nc, nd), axis=1)
    nd, nc = np.take_along_axis(nd, order, axis=1), np.take_along_axis(nc, order, axis=1)
    cnt = t_cnt[np.take_along_axis(near, order, axis=1)]
    before = np.cumsum(cnt, axis=1) - cnt
    take = np.clip(np.minimum(cnt, k - before), 0, None).astype(np.float64)
    exact = nd[:, :1] == 0
    with np.errstate(divide="ignore", invalid="ignore"):
        weight = np.where(exact, np.where(nd == 0, take, 0.0), take / nd)
    totals = np.zeros((len(q), len(names)))
    np.add.at(totals, (np.repeat(np.arange(len(q)), nc.shape[1]), nc.ravel()), weight.ravel())
    return np.asarray(names, dtype=object)[np.argmax(totals, axis=1)]


def _knn_cells(pts: DataFrame, queries: DataFrame, feats: list[str], k: int, out: str, first_cells: int) -> DataFrame:
    """Exact kNN through a join on cubic cells, widening cells for unsettled queries.

    Every join shuffles both sides: a broadcast would bring points and
    candidates to the driver again at each cell size.
    """
    d = len(feats)
    qcoords = queries.select(*[F.col(c).cast("double").alias(f"_q{i}") for i, c in enumerate(feats)]).distinct()

    bounds = pts.agg(
        *[F.min(f"_t{i}").alias(f"lo{i}") for i in range(d)], *[F.max(f"_t{i}").alias(f"hi{i}") for i in range(d)]
    ).first()
    qb = qcoords.agg(
        *[F.min(f"_q{i}").alias(f"lo{i}") for i in range(d)], *[F.max(f"_q{i}").alias(f"hi{i}") for i in range(d)]
    ).first()
    if bounds is None or bounds["lo0"] is None or qb is None or qb["lo0"] is None:
        return queries.withColumn(out, F.lit(None).cast("string"))
    span = max(
        max(bounds[f"hi{i}"], qb[f"hi{i}"]) - min(bounds[f"lo{i}"], qb[f"lo{i}"]) for i in range(d)
    )
    span = span if span > 0 else 1.0
    # First edge: about the side of a cube expected to hold k training rows
    # if they were spread evenly; each later level is sqrt(2) times wider, and
    # the last covers the whole range.
    total = pts.agg(F.sum("_cnt")).first()[0] or 1
    edge = span * min(1.0, (k / float(total)) ** (1.0 / d)) / first_cells * 8
    edge = max(edge, span / 4096)
    edges = []
    while edge < span:
        edges.append(edge)
        edge *= 2.0**0.5
    edges.append(span * 1.01 + 1e-9)

    offsets = list(itertools.product((-1, 0, 1), repeat=d))
    off_arr = F.array(*[F.array(*[F.lit(v) for v in o]) for o in offsets])
    qkey = [f"_q{i}" for i in range(d)]
    # ``_need`` is the best known upper bound on a query's k-th distance: the
    # k-th distance among candidates it has already seen. A query skips levels
    # too narrow for that bound, and candidates beyond it are dropped before
    # the sort.
    pending = qcoords.withColumn("_need", F.lit(None).cast("double")).checkpoint(eager=True)
    settled = []
    for level, edge in enumerate(edges):
        last = level == len(edges) - 1
        active = pending if last else pending.where(F.col("_need").isNull() | (F.col("_need") <= edge))
        cells = pts.select("*", *[F.floor(F.col(f"_t{i}") / edge).cast("long").alias(f"_c{i}") for i in range(d)])
        probe = active.select("*", F.explode(off_arr).alias("_off")).select(
            *qkey,
            "_need",
            *[(F.floor(F.col(f"_q{i}") / edge).cast("long") + F.col("_off")[i]).alias(f"_c{i}") for i in range(d)],
        )
        cand = probe.join(cells.hint("merge"), on=[f"_c{i}" for i in range(d)])
        dist = F.sqrt(sum((F.pow(F.col(f"_q{i}") - F.col(f"_t{i}"), 2) for i in range(d)), F.lit(0.0)))
        cand = cand.select(*qkey, "_lab", "_cnt", "_need", dist.alias("_d")).where(
            F.col("_need").isNull() | (F.col("_d") <= F.col("_need"))
        )
        w = Window.partitionBy(*qkey).orderBy("_d", "_lab").rowsBetween(Window.unboundedPreceding, -1)
        ranked = cand.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
        # Each level's nearest candidates are materialised (in the checkpoint
        # folder) so later levels and the vote do not recompute the chain.
        taken = (
            ranked.where(F.col("_before") < k)
            .withColumn("_take", F.least(F.col("_cnt"), F.lit(k) - F.col("_before")))
            .drop("_need")
            .checkpoint(eager=True)
        )
        summary = taken.groupBy(*qkey).agg(
            F.sum("_take").alias("_n"), F.max("_d").alias("_kth"), F.min("_d").alias("_dmin")
        )
        if last:
            ok = summary
        else:
            # The 3^d block around a query's cell holds every point closer
            # than one edge plus the query's distance to its own cell wall
            # (less a rounding margin), so that is the radius that settles it.
            wall = F.least(
                *[
                    F.least(
                        F.col(f"_q{i}") - F.floor(F.col(f"_q{i}") / edge) * edge,
                        (F.floor(F.col(f"_q{i}") / edge) + 1) * edge - F.col(f"_q{i}"),
                    )
                    for i in range(d)
                ],
                F.lit(edge),
            )
            radius = F.lit(edge * (1 - 1e-9)) + wall
            ok = summary.where((F.col("_n") >= k) & (F.col("_kth") <= radius))
        votes = taken.join(ok.select(*qkey, "_dmin").hint("merge"), on=qkey)
        weight = F.when(F.col("_dmin") == 0, F.when(F.col("_d") == 0, F.col("_take").cast("double"))).otherwise(
            F.col("_take") / F.col("_d")
        )
        per_label = votes.groupBy(*qkey, "_lab").agg(F.sum(weight).alias("_w")).where(F.col("_w").isNotNull())
        best = per_label.groupBy(*qkey).agg(F.min_by("_lab", F.struct(-F.col("_w"), F.col("_lab"))).alias(out))
        settled.append(best)
        if last:
            break
        bound = summary.where(F.col("_n") >= k).select(*qkey, "_kth")
        pending = (
            pending.join(ok.select(*qkey).hint("merge"), on=qkey, how="left_anti")
            .join(bound.hint("merge"), on=qkey, how="left")
            .select(*qkey, F.least("_need", "_kth").alias("_need"))
            .checkpoint(eager=True)
        )
    answers = settled[0]
    for s in settled[1:]:
        answers = answers.unionByName(s)
    keyed = queries.select("*", *[F.col(c).cast("double").alias(f"_q{i}") for i, c in enumerate(feats)])
    return keyed.join(answers.hint("merge"), on=[f"_q{i}" for i in range(d)], how="left").drop(*[f"_q{i}" for i in range(d)])
