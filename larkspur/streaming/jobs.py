"""Structured Streaming versions of the page-count and weather clean-up jobs.

Both read new files from a folder as they arrive and keep their progress in a
checkpoint folder, so a stopped job restarts where it left off.

* The weather clean-up is stateless: each row is filtered and projected on
  its own and appended through the file sink, whose commit log makes the
  output exactly-once across restarts.
* The hourly top page stores each micro-batch's leaders per hour in a part of
  their own, and readers take the leaders among those. A batch that runs again
  after a failure replaces its own part and touches no other, which together
  with the checkpointed offsets neither loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.plans.pages import PAGECOUNT_LINE_SCHEMA, top_page_per_hour
from larkspur.plans.weather import clean_observations
from larkspur.operators.ranking import top_ties
from larkspur.sources.tables import OBSERVATIONS_SCHEMA

TOP_PAGE_SCHEMA = "hour string, title string, views bigint"


def pagecount_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Page-count lines from files arriving in ``source_dir``, tagged with their file name."""
    reader = (
        spark.readStream.schema(PAGECOUNT_LINE_SCHEMA)
        .option("sep", " ")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("nullValue", "\u0001")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.csv(source_dir)
    return raw.select(
        F.col("_metadata.file_name").alias("hour_file"),
        "language",
        "title",
        F.col("views").try_cast("long").alias("views"),
        F.col("bytes").try_cast("long").alias("bytes"),
    )


def read_top_page_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The leaders of every hour over all batches so far."""
    stored = spark.read.schema(f"{TOP_PAGE_SCHEMA}, batch bigint").parquet(table_dir)
    return top_ties(stored.select("hour", "title", "views").distinct(), ["hour"], "views")


def _store_leaders(table_dir: str):
    def store(batch: DataFrame, batch_id: int) -> None:
        top_page_per_hour(batch).write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")

    return store


def start_top_page_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the hourly top-page job; its result table lives in ``table_dir``."""
    # An empty part gives the table a form before the first batch.
    spark.createDataFrame([], TOP_PAGE_SCHEMA).write.mode("overwrite").parquet(f"{table_dir}/batch=-1")
    writer = (
        pagecount_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(_store_leaders(table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def observation_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily records from header-less CSV files arriving in ``source_dir``."""
    reader = spark.readStream.schema(OBSERVATIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(source_dir, header=False)


def start_weather_etl_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the clean-up job: appends gzip JSON lines of cleaned rows to ``output_dir``."""
    cleaned = clean_observations(observation_stream(spark, source_dir, max_files_per_trigger))
    writer = (
        cleaned.writeStream.format("json")
        .option("compression", "gzip")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_weather_etl_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows committed by the clean-up stream (the sink's log hides partial files)."""
    return spark.read.schema("station string, date string, tmax double").json(output_dir)
