"""Jobs over GPS walks and the phone and accelerometer readings taken during them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions.expressions import epoch_micros, haversine_m, round_time
from larkspur.operators.ranking import longest_group, one_best_row, with_next
from larkspur.operators.smoothing import kalman_by_series
from larkspur.sources.tables import read_table

BUCKET_SECONDS = 4.0
OFFSET_STEPS = range(-50, 51)  # clock shifts of -5.0 s to 5.0 s in steps of 0.1 s
OFFSET_STEP_MICROS = 100_000
# Shifts that put the phone readings in the same buckets have equal scores,
# but the sums behind them may be added up in different orders; scores
# within this share of the largest score magnitude of a walk count as ties.
SCORE_TIE_TOLERANCE = 1e-9

# Model settings of the track smoother: state and observation (lat, lon, Bx, By).
TRACK_STATE = ["lat", "lon", "Bx", "By"]
TRACK_OBSERVATION_STD = [5e-5, 5e-5, 2.0, 2.0]
TRACK_TRANSITION_STD = [1e-5, 1e-5, 2.0, 2.0]
TRACK_TRANSITION = [
    [1.0, 0.0, 5e-7, 34e-7],
    [0.0, 1.0, -49e-7, 9e-7],
    [0.0, 0.0, 1.0, 0.0],
    [0.0, 0.0, 0.0, 1.0],
]

GPX_NAMESPACE = "http://www.topografix.com/GPX/1/0"


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "track_points")


# ---------------------------------------------------------------- lengths and extents


def path_length(
    points: DataFrame,
    key: str = "track_id",
    order: str = "seq",
    lat: str = "lat",
    lon: str = "lon",
    longest: int | None = None,
):
    """Points and summed great-circle length (m) between consecutive points of every track.

    Each point is paired with the next one of its track (see ``with_next``,
    which keeps a very long track off a single task); ``longest`` is a known
    bound on the points of any track, counted when not given.
    """
    paired = with_next(points.select(key, order, lat, lon), key, order, [lat, lon], longest=longest)
    step = haversine_m(F.col(lat), F.col(lon), F.col(f"_next_{lat}"), F.col(f"_next_{lon}"))
    legs = paired.select(key, step.alias("_leg"))
    return legs.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_points"), F.coalesce(F.sum("_leg"), F.lit(0.0)).alias("length_m")
    )


def track_length_query(spark: SparkSession, folder: str) -> DataFrame:
    return path_length(_points(spark, folder))


TRACK_LENGTH_SQL = """
WITH p AS (SELECT track_id, seq, lat, lon,
                  lag(lat) OVER (PARTITION BY track_id ORDER BY seq) AS plat,
                  lag(lon) OVER (PARTITION BY track_id ORDER BY seq) AS plon FROM track_points)
SELECT track_id, count(*)::BIGINT AS n_points,
       coalesce(sum(CASE WHEN plat IS NOT NULL THEN 2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(lat - plat) / 2), 2)
            + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)))) END), 0.0) AS length_m
FROM p GROUP BY track_id
"""


def first_track_points(points: DataFrame) -> DataFrame:
    return one_best_row(points, ["track_id"], [F.col("seq")], ["seq", "ts", "lat", "lon", "ele"])


FIRST_TRACK_POINTS_SQL = """
SELECT track_id, seq, ts, lat, lon, ele FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY seq) AS rk FROM track_points) WHERE rk = 1
"""


def first_track_points_query(spark: SparkSession, folder: str) -> DataFrame:
    return first_track_points(_points(spark, folder))


def track_time_extent(points: DataFrame) -> DataFrame:
    agg = points.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return agg.withColumn(
        "duration_s", (epoch_micros("last_ts") - epoch_micros("first_ts")).cast("double") / 1e6
    )


TRACK_TIME_EXTENT_SQL = """
SELECT track_id, count(*)::BIGINT AS n_points, min(ts) AS first_ts, max(ts) AS last_ts,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s
FROM track_points GROUP BY track_id
"""


def track_time_extent_query(spark: SparkSession, folder: str) -> DataFrame:
    return track_time_extent(_points(spark, folder))


# ---------------------------------------------------------------- compass join and smoothing


def track_compass_join(points: DataFrame, phone: DataFrame) -> DataFrame:
    """Every GPS point with the phone's Bx and By taken at the same instant (left join)."""
    compass = phone.select(
        "track_id", F.col("datetime").alias("ts"), F.col("Bx").alias("Bx"), F.col("By").alias("By")
    )
    return points.select("track_id", "seq", "ts", "lat", "lon").join(compass, on=["track_id", "ts"], how="left").select(
        "track_id", "seq", "ts", "lat", "lon", "Bx", "By"
    )


TRACK_COMPASS_JOIN_SQL = """
SELECT p.track_id, p.seq, p.ts, p.lat, p.lon, r.Bx, r.By
FROM track_points p LEFT JOIN phone_readings r ON p.track_id = r.track_id AND p.ts = r.datetime
"""


def track_compass_join_query(spark: SparkSession, folder: str) -> DataFrame:
    return track_compass_join(_points(spark, folder), read_table(spark, folder, "phone_readings"))


def smoothed_track_points(points: DataFrame, phone: DataFrame) -> DataFrame:
    """Kalman-smoothed positions of every track, with the compass readings in the state."""
    joined = track_compass_join(points, phone).where(F.col("Bx").isNotNull() & F.col("By").isNotNull())
    smoothed = kalman_by_series(
        joined, "track_id", "seq", TRACK_STATE, TRACK_TRANSITION, TRACK_TRANSITION_STD, TRACK_OBSERVATION_STD
    )
    return smoothed.select("track_id", "seq", "ts", F.col("lat_s").alias("lat"), F.col("lon_s").alias("lon"))


def smoothed_track_points_query(spark: SparkSession, folder: str) -> DataFrame:
    return smoothed_track_points(_points(spark, folder), read_table(spark, folder, "phone_readings"))


def track_distance(points: DataFrame, phone: DataFrame) -> DataFrame:
    """Each track's length before and after smoothing."""
    # Smoothed tracks keep a subset of each track's points, so one count of
    # the raw points bounds both.
    longest = longest_group(points, "track_id")
    raw = path_length(points, longest=longest).select("track_id", F.col("length_m").alias("distance_m"))
    smooth = path_length(smoothed_track_points(points, phone), longest=longest).select(
        "track_id", F.col("length_m").alias("smoothed_distance_m")
    )
    return raw.join(smooth, on="track_id", how="left").select(
        "track_id", "distance_m", F.coalesce("smoothed_distance_m", F.lit(0.0)).alias("smoothed_distance_m")
    )


def track_distance_query(spark: SparkSession, folder: str) -> DataFrame:
    return track_distance(_points(spark, folder), read_table(spark, folder, "phone_readings"))


def format_distances(distances: DataFrame) -> DataFrame:
    """Both distances as text with two decimals, for reports."""
    return distances.select(
        "track_id",
        F.format_string("%.2f", "distance_m").alias("distance_m"),
        F.format_string("%.2f", "smoothed_distance_m").alias("smoothed_distance_m"),
    )


# ---------------------------------------------------------------- GPX


def gpx_documents(
    points: DataFrame, key: str = "track_id", order: str = "seq", digits: int = 10, with_time: bool = True
) -> DataFrame:
    """One GPX 1.0 document per track, points in ``order``; returns (key, n_points, document).

    A track's points are gathered into one sorted array, so a track (one
    walk) must fit in a task's memory; tracks themselves spread over tasks.
    """
    fmt = f"%.{digits}f"
    pts = points.select(
        key,
        F.struct(
            F.col(order).alias("o"),
            F.format_string(fmt, F.col("lat")).alias("lat"),
            F.format_string(fmt, F.col("lon")).alias("lon"),
            F.date_format(F.to_utc_timestamp(F.col("ts"), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("t")
            if with_time
            else F.lit(None).cast("string").alias("t"),
        ).alias("p"),
    )
    grouped = pts.groupBy(key).agg(F.array_sort(F.collect_list("p")).alias("_pts"))
    trkpt = F.transform(
        "_pts",
        lambda p: F.concat(
            F.lit('<trkpt lat="'),
            p["lat"],
            F.lit('" lon="'),
            p["lon"],
            F.lit('">'),
            F.coalesce(F.concat(F.lit("<time>"), p["t"], F.lit("</time>")), F.lit("")),
            F.lit("</trkpt>"),
        ),
    )
    doc = F.concat(
        F.lit(f'<?xml version="1.0" encoding="UTF-8"?>\n<gpx version="1.0" xmlns="{GPX_NAMESPACE}"><trk><trkseg>'),
        F.array_join(trkpt, ""),
        F.lit("</trkseg></trk></gpx>\n"),
    )
    return grouped.select(key, F.size("_pts").cast("long").alias("n_points"), doc.alias("document"))


def gpx_track_export_query(spark: SparkSession, folder: str) -> DataFrame:
    return gpx_documents(_points(spark, folder))


def smoothed_track_export(points: DataFrame, phone: DataFrame) -> DataFrame:
    """Every smoothed track as a GPX document for maps: 7 decimals, no times."""
    return gpx_documents(smoothed_track_points(points, phone), digits=7, with_time=False)


def smoothed_track_export_query(spark: SparkSession, folder: str) -> DataFrame:
    return smoothed_track_export(_points(spark, folder), read_table(spark, folder, "phone_readings"))


def write_gpx_documents(documents: DataFrame, path: str, key: str = "track_id") -> None:
    """One file per track: a ``key=<id>`` folder holding that track's document."""
    documents.select(key, "document").repartition(key).write.partitionBy(key).text(path)


def report_track_distances(points: DataFrame, phone: DataFrame, gpx_path: str) -> DataFrame:
    """Write every smoothed track as a GPX file and return the lengths before and after smoothing, for a report."""
    write_gpx_documents(smoothed_track_export(points, phone), gpx_path)
    return format_distances(track_distance(points, phone))


_GPX_POINT = T.StructType(
    [
        T.StructField("_lat", T.DoubleType()),
        T.StructField("_lon", T.DoubleType()),
        T.StructField("time", T.StringType()),
    ]
)
GPX_SCHEMA = T.StructType(
    [
        T.StructField(
            "trk",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "trkseg",
                            T.ArrayType(T.StructType([T.StructField("trkpt", T.ArrayType(_GPX_POINT))])),
                        )
                    ]
                )
            ),
        )
    ]
)


def read_gpx(spark: SparkSession, path: str) -> DataFrame:
    """Point rows (track_id, seq, ts, lat, lon) from a folder of GPX documents.

    ``seq`` is the 0-based position in the document across segments;
    ``track_id`` comes from a ``track_id=<n>`` folder or from the file name.
    Documents with or without the GPX namespace are read.
    """
    docs = (
        spark.read.format("xml")
        .option("rowTag", "gpx")
        .option("ignoreNamespace", "true")
        .schema(GPX_SCHEMA)
        .load(path)
        .select("trk", F.col("_metadata.file_path").alias("_path"))
    )
    tid = F.coalesce(
        F.nullif(F.regexp_extract("_path", r"track_id=(-?\d+)/", 1), F.lit("")),
        F.nullif(F.regexp_extract("_path", r"(-?\d+)(\.[A-Za-z]+)?$", 1), F.lit("")),
    ).cast("long")
    pts = F.flatten(F.transform("trk", lambda t: F.flatten(F.transform(t["trkseg"], lambda s: s["trkpt"]))))
    exploded = docs.select(tid.alias("track_id"), F.posexplode(pts).alias("seq", "p"))
    return exploded.select(
        "track_id",
        F.col("seq").cast("int").alias("seq"),
        F.col("p.time").try_cast("timestamp").alias("ts"),
        F.col("p._lat").alias("lat"),
        F.col("p._lon").alias("lon"),
    )


# ---------------------------------------------------------------- sensor alignment


def bucket_means(df: DataFrame, ts: str, cols: list[str], key: str = "track_id", width: float = BUCKET_SECONDS):
    """Mean of ``cols`` per key and nearest multiple of ``width`` seconds (halves to even)."""
    return df.groupBy(key, round_time(ts, width).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]
    )


def accel_bucket_means_query(spark: SparkSession, folder: str) -> DataFrame:
    return bucket_means(read_table(spark, folder, "accel_readings"), "timestamp", ["x", "y", "z"])


ACCEL_BUCKET_MEANS_SQL = """
SELECT track_id, make_timestamp((round_even(epoch_us(timestamp) / 4000000.0, 0) * 4000000)::BIGINT) AS bucket,
       count(*)::BIGINT AS n, avg(x) AS x, avg(y) AS y, avg(z) AS z
FROM accel_readings GROUP BY 1, 2
"""


def _floor_div(num, den: int):
    """Exact floor division of a long column by a positive constant."""
    return ((num - F.pmod(num, F.lit(den))) / F.lit(den)).cast("long")


def _shifted_bucket_means(phone: DataFrame, width_us: int, first_step: int, last_step: int) -> DataFrame:
    """Mean gFx per (walk, shift step, bucket) for every shift, without copying readings per shift.

    As the shift grows a reading's bucket only moves up, so over all shifts
    it visits a few buckets, each for a contiguous run of steps. The first
    step at which the shifted time rounds to bucket b or above is found in
    integer microseconds (an exact halfway time goes to the even bucket), so
    each reading emits +value at the start and -value after the end of each
    run. Running sums of those changes per (walk, bucket), in step order,
    give every shift's sum and count; each run of equal sums is then spread
    over its steps.
    """
    step_us, half = OFFSET_STEP_MICROS, width_us // 2
    us = F.col("_us")

    def bucket_at(step: int):
        return F.bround((us + F.lit(step * step_us)).cast("double") / width_us, 0).cast("long")

    def first_step_reaching(b):
        # Smallest step s with round((us + s * step) / width) >= b.
        edge = b * F.lit(width_us) - F.lit(half) - us
        base = _floor_div(edge, step_us)
        tie = (F.pmod(edge, F.lit(step_us)) == 0) & (F.pmod(b, F.lit(2)) == 0)
        return F.when(tie, base).otherwise(base + 1)

    g = F.coalesce(F.col("gFx"), F.lit(0.0))
    c = F.when(F.col("gFx").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")
    readings = phone.select("track_id", epoch_micros("datetime").alias("_us"), g.alias("_g"), c.alias("_c"))
    runs = readings.where(us.isNotNull()).select(
        "track_id", "_us", "_g", "_c",
        F.explode(F.sequence(bucket_at(first_step), bucket_at(last_step))).alias("bucket"),
    )
    runs = runs.select(
        "track_id", "bucket", "_g", "_c",
        F.greatest(F.lit(first_step), first_step_reaching(F.col("bucket")).cast("long")).alias("_from"),
        F.least(F.lit(last_step), first_step_reaching(F.col("bucket") + 1) - 1).alias("_to"),
    ).where(F.col("_from") <= F.col("_to"))
    changes = runs.select(
        "track_id",
        "bucket",
        F.explode(
            F.filter(
                F.array(
                    F.struct(F.col("_from").alias("step"), F.col("_g").alias("dg"), F.col("_c").alias("dc")),
                    F.when(
                        F.col("_to") < last_step,
                        F.struct((F.col("_to") + 1).alias("step"), (-F.col("_g")).alias("dg"), (-F.col("_c")).alias("dc")),
                    ),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("_d"),
    ).groupBy("track_id", "bucket", F.col("_d.step").alias("step")).agg(
        F.sum("_d.dg").alias("dg"), F.sum("_d.dc").alias("dc")
    )
    order = Window.partitionBy("track_id", "bucket").orderBy("step")
    running = changes.select(
        "track_id",
        "bucket",
        "step",
        F.sum("dg").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_s"),
        F.sum("dc").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_n"),
        F.coalesce(F.lead("step").over(order) - 1, F.lit(last_step)).alias("_until"),
    ).where(F.col("_n") > 0)
    return running.select(
        "track_id",
        F.explode(F.sequence(F.col("step"), F.col("_until"))).alias("step"),
        "bucket",
        (F.col("_s") / F.col("_n")).alias("g"),
    )


def clock_offset_search(accel: DataFrame, phone: DataFrame) -> DataFrame:
    """Per walk, the phone clock shift (-5 s to 5 s by 0.1 s) whose bucket means best match the accelerometer.

    Every reading reaches each bucket for a contiguous run of shifts, so
    each shift's bucket means come from a few change rows per reading (see
    ``_shifted_bucket_means``) rather than from 101 copies of it; one join
    and one sum score all shifts.
    Shifts with no common bucket score 0; the lowest shift wins ties (scores
    equal up to summation rounding, see ``SCORE_TIE_TOLERANCE``).
    """
    width_us = int(BUCKET_SECONDS * 1_000_000)
    first_step, last_step = OFFSET_STEPS.start, OFFSET_STEPS.stop - 1
    steps = F.sequence(F.lit(first_step), F.lit(last_step))
    phone_means = _shifted_bucket_means(phone, width_us, first_step, last_step)
    accel_bucket = F.bround(epoch_micros("timestamp").cast("double") / width_us, 0).cast("long")
    accel_means = accel.groupBy("track_id", accel_bucket.alias("bucket")).agg(F.avg("x").alias("a"))
    scores = (
        phone_means.join(accel_means, on=["track_id", "bucket"])
        .groupBy("track_id", "step")
        .agg(F.sum(F.col("g") * F.col("a")).alias("score"))
    )
    tracks = accel.select("track_id").distinct().join(phone.select("track_id").distinct(), on="track_id")
    grid = tracks.select("track_id", F.explode(steps).alias("step"))
    full = grid.join(scores, on=["track_id", "step"], how="left").withColumn(
        "score", F.coalesce("score", F.lit(0.0))
    )
    top = full.groupBy("track_id").agg(F.max("score").alias("_top"), F.max(F.abs("score")).alias("_mag"))
    near = full.join(top, on="track_id").where(
        F.col("score") >= F.col("_top") - F.lit(SCORE_TIE_TOLERANCE) * F.col("_mag")
    )
    best = near.groupBy("track_id").agg(F.min_by(F.struct("step", "score"), F.col("step")).alias("b"))
    return best.select("track_id", (F.col("b.step") / 10.0).alias("offset"), F.col("b.score").alias("score"))


CLOCK_OFFSET_SEARCH_SQL = """
WITH a AS (SELECT track_id, round_even(epoch_us(timestamp) / 4000000.0, 0)::BIGINT AS bucket, avg(x) AS a
           FROM accel_readings GROUP BY 1, 2),
st AS (SELECT range AS step FROM range(-50, 51)),
p AS (SELECT ph.track_id, st.step,
             round_even((epoch_us(ph.datetime) + st.step * 100000) / 4000000.0, 0)::BIGINT AS bucket,
             avg(ph.gFx) AS g
      FROM phone_readings ph CROSS JOIN st GROUP BY 1, 2, 3),
sc AS (SELECT p.track_id, p.step, sum(p.g * a.a) AS score
       FROM p JOIN a ON p.track_id = a.track_id AND p.bucket = a.bucket GROUP BY 1, 2),
t AS (SELECT DISTINCT a2.track_id FROM accel_readings a2
      JOIN (SELECT DISTINCT track_id FROM phone_readings) p2 ON a2.track_id = p2.track_id),
scored AS (SELECT t.track_id, st.step, coalesce(sc.score, 0.0) AS score
           FROM t CROSS JOIN st LEFT JOIN sc ON sc.track_id = t.track_id AND sc.step = st.step),
top AS (SELECT track_id, max(score) AS best, max(abs(score)) AS mag FROM scored GROUP BY 1)
SELECT f.track_id, min(f.step) / 10.0 AS offset, arg_min(f.score, f.step) AS score
FROM scored f JOIN top ON f.track_id = top.track_id
WHERE f.score >= top.best - 1e-9 * top.mag
GROUP BY f.track_id
"""


def clock_offset_search_query(spark: SparkSession, folder: str) -> DataFrame:
    return clock_offset_search(read_table(spark, folder, "accel_readings"), read_table(spark, folder, "phone_readings"))


def walk_fusion(accel: DataFrame, phone: DataFrame, points: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Accelerometer, clock-corrected phone and GPS means per walk and 4-second mark present in all three."""
    if offsets is None:
        offsets = clock_offset_search(accel, phone)
    shift = (F.round(F.col("offset") * 10).cast("long") * OFFSET_STEP_MICROS)
    phone_shifted = phone.join(offsets.select("track_id", "offset"), on="track_id").select(
        "track_id", F.timestamp_micros(epoch_micros("datetime") + shift).alias("datetime"), "gFx", "Bx", "By"
    )
    a = bucket_means(accel, "timestamp", ["x"]).drop("n")
    p = bucket_means(phone_shifted, "datetime", ["gFx", "Bx", "By"]).drop("n")
    g = bucket_means(points.where(F.col("ts").isNotNull()), "ts", ["lat", "lon"]).drop("n")
    fused = a.join(p, on=["track_id", "bucket"]).join(g, on=["track_id", "bucket"])
    return fused.select("track_id", F.col("bucket").alias("datetime"), "x", "gFx", "Bx", "By", "lat", "lon")


# The fused record in SQL, used by the report below. Its averages agree with the
# job's to rounding, not digit for digit, since the two engines add in
# different orders.
WALK_FUSION_SQL = f"""
WITH off AS ({CLOCK_OFFSET_SEARCH_SQL}),
a AS (SELECT track_id, round_even(epoch_us(timestamp) / 4000000.0, 0)::BIGINT AS bucket, avg(x) AS x
      FROM accel_readings GROUP BY 1, 2),
p AS (SELECT ph.track_id,
             round_even((epoch_us(ph.datetime) + round(off.offset * 10)::BIGINT * 100000) / 4000000.0, 0)::BIGINT
                 AS bucket,
             avg(ph.gFx) AS gFx, avg(ph.Bx) AS Bx, avg(ph.By) AS By
      FROM phone_readings ph JOIN off ON ph.track_id = off.track_id GROUP BY 1, 2),
g AS (SELECT track_id, round_even(epoch_us(ts) / 4000000.0, 0)::BIGINT AS bucket, avg(lat) AS lat, avg(lon) AS lon
      FROM track_points WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT a.track_id, make_timestamp(a.bucket * 4000000) AS datetime, a.x, p.gFx, p.Bx, p.By, g.lat, g.lon
FROM a JOIN p ON a.track_id = p.track_id AND a.bucket = p.bucket
       JOIN g ON a.track_id = g.track_id AND a.bucket = g.bucket
"""

WALK_OFFSETS_REPORT_SQL = f"""
WITH off AS ({CLOCK_OFFSET_SEARCH_SQL}),
fused AS ({WALK_FUSION_SQL})
SELECT off.track_id, printf('%.1f', off.offset) AS offset, count(fused.track_id)::BIGINT AS fused_marks
FROM off LEFT JOIN fused ON off.track_id = fused.track_id
GROUP BY off.track_id, off.offset
"""


def walk_offsets_report(accel: DataFrame, phone: DataFrame, points: DataFrame) -> DataFrame:
    """Each walk's best phone clock offset, written with one decimal, beside its number of fused 4-second marks.

    Walks found in the accelerometer and phone tables but with no mark shared
    by all three sources report 0 marks.
    """
    offsets = clock_offset_search(accel, phone).checkpoint(eager=True)
    fused = walk_fusion(accel, phone, points, offsets).groupBy("track_id").agg(F.count(F.lit(1)).alias("fused_marks"))
    return offsets.join(fused, on="track_id", how="left").select(
        "track_id",
        F.format_string("%.1f", F.col("offset")).alias("offset"),
        F.coalesce(F.col("fused_marks"), F.lit(0)).cast("long").alias("fused_marks"),
    )


def walk_offsets_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return walk_offsets_report(
        read_table(spark, folder, "accel_readings"), read_table(spark, folder, "phone_readings"), _points(spark, folder)
    )


def walk_fusion_query(spark: SparkSession, folder: str) -> DataFrame:
    return walk_fusion(
        read_table(spark, folder, "accel_readings"),
        read_table(spark, folder, "phone_readings"),
        read_table(spark, folder, "track_points"),
    )


def write_walk_outputs(fused: DataFrame, gpx_path: str, csv_path: str) -> None:
    """GPX of each walk's (datetime, lat, lon) and CSV with a header of (track_id, datetime, Bx, By)."""
    docs = gpx_documents(
        fused.select("track_id", F.col("datetime").alias("ts"), "lat", "lon", F.col("datetime").alias("o")),
        order="o",
    )
    write_gpx_documents(docs, gpx_path)
    fused.select("track_id", "datetime", "Bx", "By").orderBy("track_id", "datetime").write.csv(csv_path, header=True)
