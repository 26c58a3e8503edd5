"""Jobs over daily weather-station records, stations and cities."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.expressions import month_label_from_yyyymmdd
from larkspur.operators.geo import nearest_site, sites_within
from larkspur.operators.models import (
    apply_min_max,
    hinge_classify,
    hinge_fit,
    kmeans_best_of,
    min_max_bounds,
    min_max_scale,
    pca_2d,
    random_fourier_features,
    stratified_split,
)
from larkspur.operators.ranking import ordered_positions
from larkspur.session import written
from larkspur.sources.tables import OBSERVATIONS_SCHEMA, read_table

ELEMENTS = ["TMAX", "TMIN", "PRCP", "SNOW", "SNWD"]
N_FEATURES = 12 * len(ELEMENTS)


def read_observations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header-less CSV of daily records with the declared eight-field schema; empty fields are null."""
    return spark.read.schema(OBSERVATIONS_SCHEMA).csv(path, header=False)


# ---------------------------------------------------------------- ETL


def clean_observations(obs: DataFrame, prefix: str = "CA", element: str = "TMAX") -> DataFrame:
    """Quality-checked rows of one element for stations with the prefix, value in degrees C."""
    kept = obs.where(
        F.col("qflag").isNull() & F.col("station").startswith(prefix) & (F.col("observation") == element)
    )
    return kept.select("station", "date", (F.col("value") / 10.0).alias("tmax"))


WEATHER_ETL_SQL = """
SELECT station, date, value / 10.0 AS tmax FROM observations
WHERE qflag IS NULL AND starts_with(station, 'CA') AND observation = 'TMAX'
"""


def write_clean(clean: DataFrame, path: str) -> None:
    clean.write.json(path, compression="gzip")


def weather_etl_query(spark: SparkSession, folder: str) -> DataFrame:
    return clean_observations(read_table(spark, folder, "observations"))


# ---------------------------------------------------------------- neighbours

NEIGHBOUR_METRES = 75_000
SUSPECT_NEIGHBOURS = 3
SUSPECT_DEGREES = 10


def temperature_neighbour_check(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily maximum temperatures beside those of stations within 75 km on the same day.

    Readings are compared as departures from their station's long-term mean.
    One is suspect if at least three neighbours exist and even the closest
    departs by over 10 degrees C more or less.

    A reading is sent to each station cell that it can reach, and meets the
    cell's readings of its day there. All neighbours of a reading are therefore
    found and summed up in one task, and pairs are never shuffled.
    """
    sites = stations.groupBy("station").agg(*[F.first(c).alias(c) for c in ("avg_tmax", "latitude", "longitude")])
    near = written(sites_within(sites, "station", NEIGHBOUR_METRES), "near-stations")
    home = near.select(F.col("site").alias("station"), "cell").distinct()
    readings = obs.where((F.col("observation") == "TMAX") & F.col("qflag").isNull()).groupBy("station", "date").agg(F.min("value").alias("value"))
    readings = readings.join(sites.select("station", "avg_tmax"), "station").select(
        "station", "date", (F.col("value") / 10).alias("tmax"), ((F.col("value") - F.col("avg_tmax")) / 10).alias("departure")
    )
    readings = written(readings, "readings")

    # For each cell that a station reaches: its neighbours there.
    reached = near.groupBy(F.col("other").alias("station"), "cell").agg(F.collect_set("site").alias("neighbour_of"))
    sent = readings.join(reached, "station").select("date", "cell", "neighbour_of", F.col("departure").alias("other_departure"))
    pairs = readings.join(home, "station", "left").join(sent, ["date", "cell"], "left")
    is_neighbour = F.array_contains("neighbour_of", F.col("station"))
    apart = F.abs(F.col("departure") - F.col("other_departure"))
    found = pairs.groupBy("date", "cell", "station", "tmax").agg(
        F.count_if(is_neighbour).alias("neighbours"), F.round(F.min(F.when(is_neighbour, apart)), 2).alias("difference")
    )
    suspect = (F.col("neighbours") >= SUSPECT_NEIGHBOURS) & (F.col("difference") > SUSPECT_DEGREES)
    return found.select("station", "date", "tmax", "neighbours", "difference", F.coalesce(suspect, F.lit(False)).alias("suspect"))


TEMPERATURE_NEIGHBOUR_CHECK_SQL = """
WITH r AS (SELECT DISTINCT o.station, date, value, (value - avg_tmax) / 10 AS departure, radians(latitude) AS phi, radians(longitude) AS lam
           FROM observations o JOIN stations s ON o.station = s.station WHERE observation = 'TMAX' AND qflag IS NULL),
p AS (SELECT a.station, a.date, abs(a.departure - b.departure) AS apart
      FROM r a JOIN r b ON a.date = b.date AND a.station <> b.station
      WHERE 2 * 6371000 * asin(sqrt(least(1, sin((b.phi - a.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((b.lam - a.lam) / 2) ** 2))) <= 75000),
n AS (SELECT station, date, count(*)::BIGINT AS neighbours, round(min(apart), 2) AS difference FROM p GROUP BY station, date)
SELECT r.station, r.date, value / 10 AS tmax, coalesce(neighbours, 0) AS neighbours, difference,
       coalesce(neighbours >= 3 AND difference > 10, false) AS suspect
FROM r LEFT JOIN n ON r.station = n.station AND r.date = n.date
"""


def write_checked_temperatures(checked: DataFrame, folder: str) -> None:
    """Write the readings that agree with their neighbours to ``accepted`` and the suspect ones to ``suspect``."""
    checked = written(checked, "checked")
    checked.where(~F.col("suspect")).write.parquet(f"{folder}/accepted")
    checked.where("suspect").write.parquet(f"{folder}/suspect")


def temperature_neighbour_check_query(spark: SparkSession, folder: str) -> DataFrame:
    return temperature_neighbour_check(read_table(spark, folder, "observations"), read_table(spark, folder, "stations"))


# ---------------------------------------------------------------- precipitation


def monthly_precipitation(obs: DataFrame) -> DataFrame:
    """Monthly precipitation total and count of non-null values per station."""
    prcp = obs.where((F.col("observation") == "PRCP") & F.col("qflag").isNull())
    return prcp.groupBy("station", month_label_from_yyyymmdd("date").alias("month")).agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("total"),
        F.count("value").alias("n"),
    )


MONTHLY_PRECIPITATION_SQL = """
SELECT station, substr(date, 1, 4) || '-' || substr(date, 5, 2) AS month,
       coalesce(sum(value), 0)::BIGINT AS total, count(value)::BIGINT AS n
FROM observations WHERE observation = 'PRCP' AND qflag IS NULL GROUP BY 1, 2
"""


def store_monthly(monthly: DataFrame, path: str) -> None:
    """Keep totals and counts together as one Parquet table for later summaries."""
    monthly.write.parquet(path)


def _months(monthly: DataFrame) -> list[str]:
    """The months present: as many as the calendar has, however many stations report."""
    return [r[0] for r in monthly.select("month").distinct().orderBy("month").collect()]


def monthly_precipitation_pivot(monthly: DataFrame) -> DataFrame:
    """One row per station with a total and a count for each month present, such as 2012-01_total and 2012-01_n.

    A month without observations at a station is null.
    """
    wide = monthly.where(F.col("month").isNotNull()).groupBy("station").pivot("month", [m for m in _months(monthly) if m])
    return wide.agg(F.first("total").alias("total"), F.first("n").alias("n"))


def monthly_precipitation_pivot_query(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_precipitation_pivot(monthly_precipitation(read_table(spark, folder, "observations")))


def write_monthly_pivot(monthly: DataFrame, path: str) -> None:
    """Station-by-month totals as CSV with a header."""
    months = _months(monthly)
    wide = monthly.groupBy("station").pivot("month", months).agg(F.first("total")).orderBy("station")
    wide.write.csv(path, header=True)


def monthly_precipitation_query(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_precipitation(read_table(spark, folder, "observations"))


def driest_station(monthly: DataFrame) -> DataFrame:
    """The station with the smallest total (smallest code on ties) and its position among all stations."""
    totals = monthly.groupBy("station").agg(F.sum("total").alias("total"))
    best = totals.agg(F.min_by(F.struct("station", "total"), F.struct("total", "station")).alias("b")).select(
        "b.*"
    )
    position = totals.join(
        F.broadcast(best.select(F.col("station").alias("_winner"))), F.col("station") < F.col("_winner")
    ).agg(F.count(F.lit(1)).alias("position"))
    return best.crossJoin(position).select("station", F.col("total").cast("long").alias("total"), "position")


DRIEST_STATION_SQL = """
WITH t AS (SELECT station, coalesce(sum(value), 0) AS total FROM observations
           WHERE observation = 'PRCP' AND qflag IS NULL GROUP BY station),
r AS (SELECT station, total, (row_number() OVER (ORDER BY station) - 1) AS position,
             row_number() OVER (ORDER BY total, station) AS best FROM t)
SELECT station, total::BIGINT AS total, position::BIGINT AS position FROM r WHERE best = 1
"""


def driest_station_query(spark: SparkSession, folder: str) -> DataFrame:
    return driest_station(monthly_precipitation(read_table(spark, folder, "observations")))


def precipitation_by_month(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("month").agg(F.try_divide(F.sum("total"), F.sum("n")).alias("mean_precipitation"))


PRECIPITATION_BY_MONTH_SQL = f"""
SELECT month, CASE WHEN sum(n) > 0 THEN sum(total) / sum(n) END AS mean_precipitation
FROM ({MONTHLY_PRECIPITATION_SQL}) GROUP BY month
"""


def precipitation_by_month_query(spark: SparkSession, folder: str) -> DataFrame:
    return precipitation_by_month(monthly_precipitation(read_table(spark, folder, "observations")))


def precipitation_by_station(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("station").agg(F.try_divide(F.sum("total"), F.sum("n")).alias("mean_precipitation"))


PRECIPITATION_BY_STATION_SQL = f"""
SELECT station, CASE WHEN sum(n) > 0 THEN sum(total) / sum(n) END AS mean_precipitation
FROM ({MONTHLY_PRECIPITATION_SQL}) GROUP BY station
"""


def precipitation_by_station_query(spark: SparkSession, folder: str) -> DataFrame:
    return precipitation_by_station(monthly_precipitation(read_table(spark, folder, "observations")))


def quarterly_precipitation(monthly: DataFrame) -> DataFrame:
    year = F.substring("month", 1, 4).cast("int")
    quarter = ((F.substring("month", 6, 2).cast("int") - 1) / 3).cast("int") + 1
    return monthly.groupBy("station", year.alias("year"), quarter.alias("quarter")).agg(
        F.sum("total").cast("long").alias("total")
    )


QUARTERLY_PRECIPITATION_SQL = f"""
SELECT station, substr(month, 1, 4)::INT AS year, ((substr(month, 6, 2)::INT - 1) // 3 + 1)::INT AS quarter,
       sum(total)::BIGINT AS total
FROM ({MONTHLY_PRECIPITATION_SQL}) GROUP BY 1, 2, 3
"""


def quarterly_precipitation_query(spark: SparkSession, folder: str) -> DataFrame:
    return quarterly_precipitation(monthly_precipitation(read_table(spark, folder, "observations")))


def station_codes(obs: DataFrame) -> DataFrame:
    """Distinct stations in ascending order, each with its 0-based position."""
    stations = obs.select("station").where(F.col("station").isNotNull()).distinct()
    return ordered_positions(stations, [F.col("station").asc()], name="code").select("station", "code")


STATION_CODES_SQL = """
SELECT station, (row_number() OVER (ORDER BY station) - 1)::BIGINT AS code
FROM (SELECT DISTINCT station FROM observations WHERE station IS NOT NULL)
"""


def station_codes_query(spark: SparkSession, folder: str) -> DataFrame:
    return station_codes(read_table(spark, folder, "observations"))


# ---------------------------------------------------------------- cities


def city_density(cities: DataFrame, max_km2: float = 10_000.0) -> DataFrame:
    kept = cities.where(F.col("population").isNotNull() & F.col("area").isNotNull())
    kept = kept.withColumn("area_km2", F.col("area") / 1_000_000.0).where(F.col("area_km2") <= max_km2)
    return kept.select(
        "name",
        "population",
        "area_km2",
        F.try_divide(F.col("population").cast("double"), F.nullif(F.col("area_km2"), F.lit(0.0))).alias("density"),
        "latitude",
        "longitude",
    )


CITY_DENSITY_SQL = """
SELECT name, population, area / 1000000.0 AS area_km2,
       CASE WHEN area <> 0 THEN population / (area / 1000000.0) END AS density, latitude, longitude
FROM cities WHERE population IS NOT NULL AND area IS NOT NULL AND area / 1000000.0 <= 10000
"""


def city_density_query(spark: SparkSession, folder: str) -> DataFrame:
    return city_density(read_table(spark, folder, "cities"))


def nearest_station(cities: DataFrame, stations: DataFrame) -> DataFrame:
    """Each city row with its nearest station, the distance and that station's avg_tmax in degrees C.

    The nearest station is found once per distinct coordinate pair and joined
    back, so repeated cities cost nothing extra.
    """
    best = nearest_site(cities, stations, "station", ["avg_tmax"])
    located = cities.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    joined = located.join(best, on=["latitude", "longitude"])
    return joined.select(
        "name", "latitude", "longitude", "station", "distance_m", (F.col("avg_tmax") / 10.0).alias("avg_tmax")
    )


NEAREST_STATION_SQL = """
WITH c AS (SELECT * FROM cities WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT c.name, c.population, c.area, c.latitude, c.longitude, s.station, s.avg_tmax,
        2 * 6371000 * asin(sqrt(least(1.0,
            pow(sin(radians(s.latitude - c.latitude) / 2), 2)
            + cos(radians(c.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - c.longitude) / 2), 2)))) AS distance_m,
        row_number() OVER (PARTITION BY c.latitude, c.longitude, c.name, c.population, c.area
                           ORDER BY 2 * 6371000 * asin(sqrt(least(1.0,
            pow(sin(radians(s.latitude - c.latitude) / 2), 2)
            + cos(radians(c.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - c.longitude) / 2), 2)))), s.station) AS rk
      FROM (SELECT DISTINCT name, population, area, latitude, longitude FROM c) c CROSS JOIN stations s)
SELECT c.name, c.latitude, c.longitude, d.station, d.distance_m, d.avg_tmax / 10.0 AS avg_tmax
FROM c JOIN d ON c.name = d.name AND c.latitude = d.latitude AND c.longitude = d.longitude
     AND c.population IS NOT DISTINCT FROM d.population AND c.area IS NOT DISTINCT FROM d.area
WHERE d.rk = 1
"""


def nearest_station_query(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_station(read_table(spark, folder, "cities"), read_table(spark, folder, "stations"))


def city_temperature(cities: DataFrame, stations: DataFrame) -> DataFrame:
    dense = city_density(cities).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    best = nearest_site(dense, stations, "station", ["avg_tmax"])
    joined = dense.join(best, on=["latitude", "longitude"])
    return joined.select("name", "population", "area_km2", "density", (F.col("avg_tmax") / 10.0).alias("avg_tmax"))


CITY_TEMPERATURE_SQL = f"""
WITH dense AS ({CITY_DENSITY_SQL}),
c AS (SELECT * FROM dense WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (SELECT DISTINCT latitude, longitude FROM c),
d AS (SELECT p.latitude, p.longitude, s.avg_tmax,
             row_number() OVER (PARTITION BY p.latitude, p.longitude ORDER BY
                 2 * 6371000 * asin(sqrt(least(1.0,
                     pow(sin(radians(s.latitude - p.latitude) / 2), 2)
                     + cos(radians(p.latitude)) * cos(radians(s.latitude))
                       * pow(sin(radians(s.longitude - p.longitude) / 2), 2)))), s.station) AS rk
      FROM p CROSS JOIN stations s)
SELECT c.name, c.population, c.area_km2, c.density, d.avg_tmax / 10.0 AS avg_tmax
FROM c JOIN d ON c.latitude = d.latitude AND c.longitude = d.longitude
WHERE d.rk = 1
"""


def write_city_temperature(rows: DataFrame, path: str) -> None:
    rows.write.csv(path, header=True)


def city_temperature_query(spark: SparkSession, folder: str) -> DataFrame:
    return city_temperature(read_table(spark, folder, "cities"), read_table(spark, folder, "stations"))


# ---------------------------------------------------------------- weather features and models


def weather_features(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Sixty monthly means per station-year (tmax, tmin, prcp, snow, snwd x 12) and the station's city.

    Each row updates one mean, per (station, year, element, month), in a
    partial aggregation; the much smaller table of means is then pivoted on
    the fixed list of sixty (element, month) keys. Snow months without rows
    count 0; station-years missing any tmax, tmin or prcp month are dropped.
    """
    good = obs.where(F.col("qflag").isNull() & F.col("observation").isin(ELEMENTS)).select(
        "station",
        F.substring("date", 1, 4).cast("int").alias("year"),
        F.substring("date", 5, 2).cast("int").alias("month"),
        "observation",
        "value",
    )
    names = [f"{el.lower()}_{m:02d}" for el in ELEMENTS for m in range(1, 13)]
    key = F.concat(F.lower("observation"), F.lit("_"), F.lpad(F.col("month").cast("string"), 2, "0"))
    means = good.groupBy("station", "year", key.alias("key")).agg(F.avg("value").alias("v"))
    per = means.groupBy("station", "year").pivot("key", names).agg(F.first("v"))
    # One filter and one projection (rather than one step per column) keep
    # the plan small: tmax, tmin and prcp months must all be present; snow
    # and snow-depth months without rows count 0.
    complete = per.where(functools.reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names[:36]]))
    values = [F.col(n) if i < 36 else F.coalesce(F.col(n), F.lit(0.0)) for i, n in enumerate(names)]
    feats = complete.select("station", "year", F.array(*[v.cast("double") for v in values]).alias("features"))
    cities = stations.select("station", "city").distinct()
    return feats.join(cities, on="station", how="left").select("station", "year", "city", "features")


WEATHER_FEATURES_SQL = """
WITH good AS (
  SELECT station, TRY_CAST(substr(date, 1, 4) AS INT) AS year, TRY_CAST(substr(date, 5, 2) AS INT) AS month,
         observation, value
  FROM observations WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD')),
m AS (SELECT station, year, observation, month, avg(value) AS v FROM good GROUP BY ALL),
sy AS (SELECT DISTINCT station, year FROM good),
grid AS (SELECT sy.station, sy.year, e.ord, e.obs, mo.month
         FROM sy, (VALUES (0, 'TMAX'), (1, 'TMIN'), (2, 'PRCP'), (3, 'SNOW'), (4, 'SNWD')) e(ord, obs),
              (SELECT range AS month FROM range(1, 13)) mo),
filled AS (SELECT g.station, g.year, g.ord, g.month,
                  CASE WHEN m.v IS NULL AND g.ord >= 3 THEN 0.0 ELSE m.v END AS v
           FROM grid g LEFT JOIN m ON m.station = g.station AND m.year IS NOT DISTINCT FROM g.year
                AND m.observation = g.obs AND m.month = g.month),
kept AS (SELECT station, year FROM filled GROUP BY station, year
         HAVING count(*) FILTER (WHERE ord < 3 AND v IS NULL) = 0),
feats AS (SELECT f.station, f.year, list(f.v ORDER BY f.ord, f.month) AS features
          FROM filled f JOIN kept k ON f.station = k.station AND f.year IS NOT DISTINCT FROM k.year
          GROUP BY f.station, f.year)
SELECT feats.station, feats.year, s.city, feats.features
FROM feats LEFT JOIN (SELECT DISTINCT station, city FROM stations) s ON feats.station = s.station
"""


def weather_features_query(spark: SparkSession, folder: str) -> DataFrame:
    return weather_features(read_table(spark, folder, "observations"), read_table(spark, folder, "stations"))


def labelled(features: DataFrame) -> DataFrame:
    return features.where(F.col("city").isNotNull())


def weather_stratified_split(features: DataFrame, seed: int = 42) -> DataFrame:
    return stratified_split(labelled(features), ["station", "year"], "city", 0.25, seed).select(
        "station", "year", "city", "split"
    )


def weather_stratified_split_query(spark: SparkSession, folder: str) -> DataFrame:
    return weather_stratified_split(weather_features_query(spark, folder))


def weather_min_max_scale(features: DataFrame) -> DataFrame:
    return min_max_scale(features, "features", N_FEATURES).select("station", "year", "city", "scaled")


WEATHER_MIN_MAX_SCALE_SQL = f"""
WITH f AS ({WEATHER_FEATURES_SQL}),
u AS (SELECT station, year, city, i, features[i] AS x FROM f, (SELECT range AS i FROM range(1, 61))),
b AS (SELECT i, min(x) AS lo, max(x) AS hi FROM u GROUP BY i),
s AS (SELECT u.station, u.year, u.city, u.i,
             CASE WHEN b.hi > b.lo THEN (u.x - b.lo) / (b.hi - b.lo) ELSE 0.0 END AS v
      FROM u JOIN b ON u.i = b.i)
SELECT station, year, city, list(v ORDER BY i) AS scaled FROM s GROUP BY station, year, city
"""


def weather_min_max_scale_query(spark: SparkSession, folder: str) -> DataFrame:
    return weather_min_max_scale(weather_features_query(spark, folder))


def _kernel_model(train: DataFrame, c_param: float, n_components: int, seed: int):
    """Fit scaler, RBF feature map and support-vector classifier on ``train``.

    Returns a function that labels any DataFrame with a ``features`` column.
    The RBF kernel exp(-gamma |x - y|^2), gamma = 1 / (d * variance of the
    scaled training values), is approximated by random Fourier features; a
    linear classifier on those features approximates the kernel machine.
    """
    cities = sorted(row.city for row in train.select("city").distinct().collect())
    if not cities:
        # Nothing to fit: every prediction is null.
        return lambda df: df.withColumn("predicted_city", F.lit(None).cast("string"))

    bounds = min_max_bounds(train, "features", N_FEATURES)
    scaled = apply_min_max(train, bounds, "features", "scaled")
    stats = scaled.select(F.explode("scaled").alias("v")).agg(F.var_pop("v").alias("_var"), F.count("v").alias("_n"))
    gamma = stats.select(
        F.when(F.col("_var") > 0, 1.0 / (N_FEATURES * F.col("_var"))).otherwise(F.lit(1.0)).alias("_gamma")
    ).checkpoint()

    def featurize(df: DataFrame) -> DataFrame:
        s = apply_min_max(df, bounds, "features", "scaled").crossJoin(F.broadcast(gamma))
        return random_fourier_features(s, "scaled", N_FEATURES, "_gamma", n_components, seed, "_z")

    mapped = written(featurize(train).select("_z", "city"), "kernel-features")
    weights = hinge_fit(mapped, "_z", "city", cities, c_param)
    return lambda df: hinge_classify(featurize(df), "_z", cities, weights, "predicted_city")


def weather_city_validation(
    features: DataFrame, c_param: float = 5.0, n_components: int = 400, seed: int = 42
) -> DataFrame:
    """One row: how many held-out labelled station-years there are and the share predicted exactly.

    The model (scaler included) is fitted on the 'train' rows of the
    stratified split and scored on its 'valid' rows.
    """
    features = features.checkpoint(eager=True)
    lab = labelled(features).join(weather_stratified_split(features).select("station", "year", "split"), on=["station", "year"])
    predict = _kernel_model(lab.where(F.col("split") == "train"), c_param, n_components, seed)
    valid = predict(lab.where(F.col("split") == "valid"))
    return valid.agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.avg((F.col("predicted_city") == F.col("city")).cast("double")).alias("accuracy"),
    )


def weather_city_accuracy_query(spark: SparkSession, folder: str) -> DataFrame:
    return weather_city_validation(weather_features_query(spark, folder))


def weather_city_classifier(
    features: DataFrame, c_param: float = 5.0, n_components: int = 400, seed: int = 42
) -> tuple[DataFrame, float]:
    """Validation accuracy of the kernel classifier, then predictions for unlabelled station-years.

    The model is validated on a stratified hold-out of the labelled rows,
    then refitted - scaler included - on all labelled rows before it labels
    the rest.
    """
    # The features feed the split, two fits and the unlabelled rows; they are
    # computed once and read back from the checkpoint folder.
    features = features.checkpoint(eager=True)
    accuracy = weather_city_validation(features, c_param, n_components, seed).first()["accuracy"]
    predict_all = _kernel_model(labelled(features), c_param, n_components, seed)
    unlabelled = features.where(F.col("city").isNull())
    predictions = predict_all(unlabelled).select("station", "year", "predicted_city")
    return predictions, (float(accuracy) if accuracy is not None else float("nan"))


def write_predictions(predictions: DataFrame, path: str) -> None:
    predictions.orderBy("station", "year").select("predicted_city").write.text(path)


def weather_city_classifier_query(spark: SparkSession, folder: str) -> DataFrame:
    predictions, _ = weather_city_classifier(weather_features_query(spark, folder))
    return predictions


def _scaled_labelled(features: DataFrame) -> DataFrame:
    lab = labelled(features)
    return min_max_scale(lab, "features", N_FEATURES).select("station", "year", "city", "scaled")


def weather_pca(features: DataFrame) -> DataFrame:
    return pca_2d(_scaled_labelled(features).checkpoint(), "scaled", N_FEATURES).select("station", "year", "pc1", "pc2")


def weather_pca_query(spark: SparkSession, folder: str) -> DataFrame:
    return weather_pca(weather_features_query(spark, folder))


def weather_kmeans(features: DataFrame, k: int = 9, restarts: int = 10, seed: int = 42) -> DataFrame:
    return kmeans_best_of(_scaled_labelled(features), "scaled", k, restarts, seed).select("station", "year", "cluster")


def weather_kmeans_query(spark: SparkSession, folder: str) -> DataFrame:
    return weather_kmeans(weather_features_query(spark, folder))


def weather_cluster_points(features: DataFrame) -> DataFrame:
    """Each labelled station-year with its 2-D position and cluster, the data behind the cluster chart."""
    base = _scaled_labelled(features).checkpoint()
    pcs = pca_2d(base, "scaled", N_FEATURES).select("station", "year", "city", "pc1", "pc2")
    clusters = kmeans_best_of(base, "scaled").select("station", "year", "cluster")
    return pcs.join(clusters, on=["station", "year"])


def weather_clusters(features: DataFrame) -> DataFrame:
    """How many station-years of each city fall in each cluster."""
    points = weather_cluster_points(features)
    return points.groupBy("city", "cluster").agg(F.count(F.lit(1)).alias("n"))


def weather_clusters_query(spark: SparkSession, folder: str) -> DataFrame:
    return weather_clusters(weather_features_query(spark, folder))


def weather_cluster_points_query(spark: SparkSession, folder: str) -> DataFrame:
    return weather_cluster_points(weather_features_query(spark, folder)).select(
        "station", "year", "city", "pc1", "pc2", "cluster"
    )
