"""Colour-name classification: features, splits, models and a decision grid."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.colour import lab_to_rgb_clipped, name_to_rgb, rgb_to_hsv, rgb_to_lab
from larkspur.operators.forests import bin_edges, binned, forest_votes
from larkspur.operators.knn import knn_classify
from larkspur.operators.models import FIT_PARALLELISM, gaussian_nb_classify, gaussian_nb_fit, holdout_split
from larkspur.session import written
from larkspur.sources.tables import read_table

SPLIT_SEED = 42
GRID_LIGHTNESS = 67.0
GRID_SIZE = 300
GRID_RANGE = (-100.0, 100.0)
FOREST_TREES = 200
FOREST_DEPTH = 20
FOREST_SEED = 42
#: Trees of a forest are grown together in groups of at least so many.
FEWEST_TREES = 20

RGB_SCALED = ["r01", "g01", "b01"]
LAB = ["lab_l", "lab_a", "lab_b"]
HSV = ["hue", "saturation", "value"]


def read_colours(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "colours")


def with_features(colours: DataFrame) -> DataFrame:
    """Adds RGB scaled to [0, 1], CIELAB and HSV columns."""
    L, a, b = rgb_to_lab("R", "G", "B")
    h, s, v = rgb_to_hsv("R", "G", "B")
    return colours.select(
        "*",
        (F.col("R") / 255.0).alias("r01"),
        (F.col("G") / 255.0).alias("g01"),
        (F.col("B") / 255.0).alias("b01"),
        L.alias("lab_l"),
        a.alias("lab_a"),
        b.alias("lab_b"),
        h.alias("hue"),
        s.alias("saturation"),
        v.alias("value"),
    )


def colour_holdout_split(colours: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return holdout_split(colours, ["R", "G", "B", "Label"], 0.25, seed).select("R", "G", "B", "Label", "split")


def colour_holdout_split_query(spark: SparkSession, folder: str) -> DataFrame:
    return colour_holdout_split(read_colours(spark, folder))


def colour_lab_features(colours: DataFrame) -> DataFrame:
    L, a, b = rgb_to_lab("R", "G", "B")
    return colours.select("R", "G", "B", "Label", L.alias("lab_l"), a.alias("lab_a"), b.alias("lab_b"))


COLOUR_LAB_FEATURES_SQL = """
WITH lin AS (
  SELECT R, G, B, Label,
         CASE WHEN R / 255.0 <= 0.04045 THEN R / 255.0 / 12.92 ELSE pow((R / 255.0 + 0.055) / 1.055, 2.4) END AS r_lin,
         CASE WHEN G / 255.0 <= 0.04045 THEN G / 255.0 / 12.92 ELSE pow((G / 255.0 + 0.055) / 1.055, 2.4) END AS g_lin,
         CASE WHEN B / 255.0 <= 0.04045 THEN B / 255.0 / 12.92 ELSE pow((B / 255.0 + 0.055) / 1.055, 2.4) END AS b_lin
  FROM colours),
xyz AS (
  SELECT R, G, B, Label,
         (0.412453 * r_lin + 0.357580 * g_lin + 0.180423 * b_lin) / 0.95047 AS x,
         (0.212671 * r_lin + 0.715160 * g_lin + 0.072169 * b_lin) AS y,
         (0.019334 * r_lin + 0.119193 * g_lin + 0.950227 * b_lin) / 1.08883 AS z
  FROM lin),
f AS (
  SELECT R, G, B, Label,
         CASE WHEN x > 0.008856 THEN cbrt(x) ELSE 7.787 * x + 16.0 / 116 END AS fx,
         CASE WHEN y > 0.008856 THEN cbrt(y) ELSE 7.787 * y + 16.0 / 116 END AS fy,
         CASE WHEN z > 0.008856 THEN cbrt(z) ELSE 7.787 * z + 16.0 / 116 END AS fz
  FROM xyz)
SELECT R, G, B, Label, 116 * fy - 16 AS lab_l, 500 * (fx - fy) AS lab_a, 200 * (fy - fz) AS lab_b FROM f
"""


def colour_lab_features_query(spark: SparkSession, folder: str) -> DataFrame:
    return colour_lab_features(read_colours(spark, folder))


def colour_hsv_features(colours: DataFrame) -> DataFrame:
    h, s, v = rgb_to_hsv("R", "G", "B")
    return colours.select("R", "G", "B", "Label", h.alias("hue"), s.alias("saturation"), v.alias("value"))


COLOUR_HSV_FEATURES_SQL = """
WITH c AS (SELECT R, G, B, Label, R / 255.0 AS rr, G / 255.0 AS gg, B / 255.0 AS bb,
                  greatest(R, G, B) / 255.0 AS v, least(R, G, B) / 255.0 AS m FROM colours),
h AS (SELECT *, CASE WHEN v = m THEN 0.0
                     WHEN bb = v THEN 4 + (rr - gg) / (v - m)
                     WHEN gg = v THEN 2 + (bb - rr) / (v - m)
                     ELSE (gg - bb) / (v - m) END / 6.0 AS h6 FROM c)
SELECT R, G, B, Label, h6 - floor(h6) AS hue,
       CASE WHEN v = 0 THEN 0.0 ELSE (v - m) / v END AS saturation, v AS value
FROM h
"""


def colour_hsv_features_query(spark: SparkSession, folder: str) -> DataFrame:
    return colour_hsv_features(read_colours(spark, folder))


def _split_features(colours: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return with_features(holdout_split(colours, ["R", "G", "B", "Label"], 0.25, seed))


def _accuracy(predicted: DataFrame, model: str) -> DataFrame:
    return predicted.agg(F.avg((F.col("prediction") == F.col("Label")).cast("double")).alias("accuracy")).select(
        F.lit(model).alias("model"), "accuracy"
    )


def _bayes(train: DataFrame, valid: DataFrame, feats: list[str]) -> DataFrame:
    model = gaussian_nb_fit(train, feats, "Label")
    return gaussian_nb_classify(valid, model, feats)


def colour_naive_bayes(colours: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    data = _split_features(colours, seed)
    train, valid = data.where(F.col("split") == "train"), data.where(F.col("split") == "valid")
    return _accuracy(_bayes(train, valid, RGB_SCALED), "bayes_rgb").unionByName(
        _accuracy(_bayes(train, valid, LAB), "bayes_lab")
    )


def colour_naive_bayes_query(spark: SparkSession, folder: str) -> DataFrame:
    return colour_naive_bayes(read_colours(spark, folder))


def lab_grid(spark: SparkSession, lightness: float = GRID_LIGHTNESS, size: int = GRID_SIZE) -> DataFrame:
    """A size x size grid of CIELAB colours at fixed lightness with their clipped sRGB channels."""
    lo, hi = GRID_RANGE
    step = (hi - lo) / (size - 1)
    cells = spark.range(size * size).select(
        (lo + (F.col("id") / size).cast("long") * step).alias("lab_a"),
        (lo + (F.col("id") % size) * step).alias("lab_b"),
    )
    r, g, b = lab_to_rgb_clipped(F.lit(lightness), F.col("lab_a"), F.col("lab_b"))
    return cells.select("lab_a", "lab_b", r.alias("red"), g.alias("green"), b.alias("blue"))


def colour_knn(colours: DataFrame, k: int = 21) -> DataFrame:
    """Grid colours named by a 1/distance-weighted vote of their k nearest labelled colours (RGB)."""
    spark = colours.sparkSession
    grid = lab_grid(spark)
    train = with_features(colours)
    labelled = knn_classify(
        train.select(*RGB_SCALED, "Label"),
        grid.select("lab_a", "lab_b", F.col("red").alias("r01"), F.col("green").alias("g01"), F.col("blue").alias("b01")),
        RGB_SCALED,
        "Label",
        k,
    )
    return labelled.select("lab_a", "lab_b", "prediction")


def colour_knn_query(spark: SparkSession, folder: str) -> DataFrame:
    return colour_knn(read_colours(spark, folder))


def _trees_at_once(rows: int, trees: int) -> int:
    """How many trees are grown together: fewer of them the more training rows there are, as each tree then has more nodes."""
    return min(trees, max(FEWEST_TREES, 1_000_000 // max(rows, 1)))


def _forest_predictions(train: DataFrame, rows: DataFrame, feats: list[str], trees: int, depth: int, seed: int) -> DataFrame:
    """Labels the rows with a random forest.

    MLlib's forests hold every tree on the driver, and trees grow with the
    training rows. It fits small forests; those of more training rows are
    grown on the executors.
    With no training rows there is nothing to fit, and every prediction is null.
    """
    if train.isEmpty():
        return rows.withColumn("prediction", F.lit(None).cast("string"))
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    indexer = StringIndexer(inputCol="Label", outputCol="_y", stringOrderType="alphabetAsc").fit(train)
    assembler = VectorAssembler(inputCols=feats, outputCol="_v")
    points = assembler.transform(indexer.transform(train))
    asked = assembler.transform(rows)
    together = _trees_at_once(train.count(), trees)
    if together < trees:
        bins = [f"_bin{i}" for i in range(len(feats))]

        def features(frame: DataFrame, keep: list[str]) -> DataFrame:
            values = vector_to_array("_v")
            return written(frame.select(*keep, *[values[i].alias(name) for i, name in enumerate(bins)]), "forest-features")

        points = features(points, ["_y"])
        edges = bin_edges(points, bins)
        asked = binned(features(asked, rows.columns), bins, edges)
        votes = _votes_by_bins(binned(points, bins, edges), asked, bins, len(indexer.labels), trees, together, depth, seed)
        voted = asked.join(votes, bins).select(*rows.columns, "_votes")
    else:
        forest = RandomForestClassifier(
            featuresCol="_v",
            labelCol="_y",
            predictionCol="_p",
            numTrees=trees,
            maxDepth=depth,
            seed=seed,
            featureSubsetStrategy="sqrt",
            # Deep trees: keep each row's node id between levels instead of
            # re-walking every tree, and let one pass grow more nodes.
            cacheNodeIds=True,
            maxMemoryInMB=1024,
        ).fit(points)
        voted = forest.transform(asked).select(*rows.columns, vector_to_array("rawPrediction").alias("_votes"))
        voted = written(voted, "forest-votes")
    # Of equal votes the first label wins.
    best = F.array_position("_votes", F.array_max("_votes")).cast("int")
    return voted.withColumn("prediction", F.element_at(F.array(*map(F.lit, indexer.labels)), best)).drop("_votes")


def _votes_by_bins(
    points: DataFrame, asked: DataFrame, bins: list[str], labels: int, trees: int, together: int, depth: int, seed: int
) -> DataFrame:
    """The votes of all trees for each combination of bins among the asked rows, saved after every few groups of trees."""
    known = points.groupBy(*bins, F.col("_y").cast("int").alias("label")).count()
    wanted = asked.select(*bins, F.lit(None).cast("int").alias("label"), F.lit(0).cast("long").alias("count")).distinct()
    cells = written(known.unionByName(wanted), "forest-cells")
    groups = [range(first, min(first + together, trees)) for first in range(0, trees, together)]
    votes = None
    for at in range(0, len(groups), FIT_PARALLELISM):
        more = forest_votes(cells, bins, labels, groups[at : at + FIT_PARALLELISM], depth, seed)
        if votes is not None:
            both = F.zip_with("_votes", "votes", lambda before, new: before + new)
            more = votes.join(more, bins).select(*bins, both.alias("votes"))
        votes = written(more.withColumnRenamed("votes", "_votes"), "forest-votes")
    return votes


def _forests(train: DataFrame, rows: DataFrame, feature_sets: list[list[str]], trees: int, depth: int, seed: int) -> list[DataFrame]:
    """Labels the rows with one forest per feature set, the fits running at once as independent jobs."""
    with ThreadPoolExecutor(max_workers=len(feature_sets)) as pool:
        return list(pool.map(lambda feats: _forest_predictions(train, rows, feats, trees, depth, seed), feature_sets))


def colour_forest(
    colours: DataFrame, trees: int = FOREST_TREES, depth: int = FOREST_DEPTH, seed: int = FOREST_SEED
) -> DataFrame:
    data = written(_split_features(colours), "colour-features")
    train, valid = data.where(F.col("split") == "train"), data.where(F.col("split") == "valid")
    rgb, hsv = _forests(train, valid, [RGB_SCALED, HSV], trees, depth, seed)
    rgb = rgb.select(F.lit("forest_rgb").alias("model"), "R", "G", "B", "Label", "prediction")
    hsv = hsv.select(F.lit("forest_hsv").alias("model"), "R", "G", "B", "Label", "prediction")
    return rgb.unionByName(hsv)


def colour_forest_query(spark: SparkSession, folder: str) -> DataFrame:
    return colour_forest(read_colours(spark, folder))


def colour_models(colours: DataFrame, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Six classifiers on one shared split: held-out accuracy of each, and each one's grid predictions."""
    spark = colours.sparkSession
    data = written(_split_features(colours, seed), "colour-features")
    train, valid = data.where(F.col("split") == "train"), data.where(F.col("split") == "valid")
    grid = lab_grid(spark)
    grid_feats = with_features(
        grid.select(
            F.col("lab_a").alias("grid_a"),
            F.col("lab_b").alias("grid_b"),
            (F.col("red") * 255).alias("R"),
            (F.col("green") * 255).alias("G"),
            (F.col("blue") * 255).alias("B"),
        )
    )

    def bayes(rows, feats):
        return gaussian_nb_classify(rows, gaussian_nb_fit(train, feats, "Label"), feats)

    def knn(rows, feats, k):
        return knn_classify(train.select(*feats, "Label"), rows, feats, "Label", k)

    def both(predict):
        return predict(valid), predict(grid_feats)

    # Each forest labels the held-out rows and the grid while it is fitted.
    asked = valid.unionByName(grid_feats, allowMissingColumns=True)
    forest_rgb, forest_hsv = (
        (labelled.where(F.col("grid_a").isNull()), labelled.where(F.col("grid_a").isNotNull()))
        for labelled in _forests(train, asked, [RGB_SCALED, HSV], FOREST_TREES, FOREST_DEPTH, FOREST_SEED)
    )

    models = {
        "bayes_rgb": both(lambda rows: bayes(rows, RGB_SCALED)),
        "bayes_lab": both(lambda rows: bayes(rows, LAB)),
        "knn_rgb": both(lambda rows: knn(rows, RGB_SCALED, 21)),
        "knn_lab": both(lambda rows: knn(rows, LAB, 15)),
        "forest_rgb": forest_rgb,
        "forest_hsv": forest_hsv,
    }
    acc = None
    grids = None
    for name, (held_out, cells) in models.items():
        a = _accuracy(held_out, name)
        g = cells.select(
            F.lit(name).alias("model"), F.col("grid_a").alias("lab_a"), F.col("grid_b").alias("lab_b"), "prediction"
        )
        acc = a if acc is None else acc.unionByName(a)
        grids = g if grids is None else grids.unionByName(g)
    return acc, grids


def write_colour_models(colours: DataFrame, accuracy_path: str, grid_path: str) -> None:
    """Fit the six classifiers once; write their accuracies as CSV and their predictions for the grid as Parquet."""
    accuracies, grids = colour_models(colours)
    accuracies.orderBy("model").write.csv(accuracy_path, header=True)
    grids.write.parquet(grid_path)


def colour_model_comparison_query(spark: SparkSession, folder: str) -> DataFrame:
    accuracies, _ = colour_models(read_colours(spark, folder))
    return accuracies


def colour_model_grid_predictions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each of the six compared models' predicted name for every cell of the LAB grid."""
    _, grids = colour_models(read_colours(spark, folder))
    return grids


def colour_decision_grid(colours: DataFrame) -> DataFrame:
    """Naive Bayes (RGB) trained on every colour, predicting each cell of the LAB grid."""
    spark = colours.sparkSession
    train = with_features(colours)
    model = gaussian_nb_fit(train, RGB_SCALED, "Label")
    grid = lab_grid(spark).select(
        "lab_a",
        "lab_b",
        "red",
        "green",
        "blue",
        F.col("red").alias("r01"),
        F.col("green").alias("g01"),
        F.col("blue").alias("b01"),
    )
    return gaussian_nb_classify(grid, model, RGB_SCALED).select("lab_a", "lab_b", "red", "green", "blue", "prediction")


def colour_decision_grid_query(spark: SparkSession, folder: str) -> DataFrame:
    return colour_decision_grid(read_colours(spark, folder))


def colour_grid_display(colours: DataFrame) -> DataFrame:
    """Each decision-grid cell with the display colour of its predicted name, the data behind the decision chart.

    The cell's own clipped colour and the predicted name's display colour
    (0-255) sit side by side, as the chart shows them.
    """
    grid = colour_decision_grid(colours)
    r, g, b = name_to_rgb("prediction")
    return grid.select(
        "lab_a",
        "lab_b",
        "red",
        "green",
        "blue",
        "prediction",
        r.alias("display_r"),
        g.alias("display_g"),
        b.alias("display_b"),
    )


def colour_grid_display_query(spark: SparkSession, folder: str) -> DataFrame:
    return colour_grid_display(read_colours(spark, folder))
