"""Declared schemas of the raw inputs and a reader that applies them.

Declaring the schema skips inference (a full pass over the input) and keeps
column types stable when a file happens to lack a field. Reads go through
``spark.read.schema(...)`` so Catalyst still prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMENTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("archived", T.BooleanType()),
        T.StructField("author", T.StringType()),
        T.StructField("author_flair_css_class", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("controversiality", T.LongType()),
        T.StructField("created_utc", T.StringType()),
        T.StructField("distinguished", T.StringType()),
        T.StructField("downs", T.LongType()),
        T.StructField("edited", T.StringType()),
        T.StructField("gilded", T.LongType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("score_hidden", T.BooleanType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("ups", T.LongType()),
    ]
)

PAGECOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("hour_file", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)

ACCESS_LOG_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("avg_tmax", T.DoubleType()),
        T.StructField("city", T.StringType()),
    ]
)

OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("observation", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("mflag", T.StringType()),
        T.StructField("qflag", T.StringType()),
        T.StructField("sflag", T.StringType()),
        T.StructField("obstime", T.StringType()),
    ]
)

CITIES_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

MACHINE_SENSORS_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("cpu_percent", T.DoubleType()),
        T.StructField("fan_rpm", T.DoubleType()),
        T.StructField("sys_load_1", T.DoubleType()),
        T.StructField("cpu_freq", T.DoubleType()),
    ]
)

TRACK_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("track_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("ele", T.DoubleType()),
    ]
)

PHONE_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("track_id", T.LongType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("gFx", T.DoubleType()),
        T.StructField("gFy", T.DoubleType()),
        T.StructField("gFz", T.DoubleType()),
        T.StructField("Bx", T.DoubleType()),
        T.StructField("By", T.DoubleType()),
        T.StructField("Bz", T.DoubleType()),
    ]
)

ACCEL_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("track_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)

SEARCHES_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("is_instructor", T.BooleanType()),
        T.StructField("login_count", T.LongType()),
        T.StructField("search_count", T.LongType()),
    ]
)

COLOURS_SCHEMA = T.StructType(
    [
        T.StructField("R", T.IntegerType()),
        T.StructField("G", T.IntegerType()),
        T.StructField("B", T.IntegerType()),
        T.StructField("Label", T.StringType()),
    ]
)

SCHEMAS = {
    "comments": COMMENTS_SCHEMA,
    "pagecounts": PAGECOUNTS_SCHEMA,
    "access_log": ACCESS_LOG_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "observations": OBSERVATIONS_SCHEMA,
    "cities": CITIES_SCHEMA,
    "machine_sensors": MACHINE_SENSORS_SCHEMA,
    "track_points": TRACK_POINTS_SCHEMA,
    "phone_readings": PHONE_READINGS_SCHEMA,
    "accel_readings": ACCEL_READINGS_SCHEMA,
    "searches": SEARCHES_SCHEMA,
    "colours": COLOURS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read Parquet table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
