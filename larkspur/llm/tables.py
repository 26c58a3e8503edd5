"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import scratch_path


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a result to the session's checkpoint folder and return it as read from there.

    Later steps start from the written files, so a lost executor costs no more
    than the step at hand, and a result used twice is computed once.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    found = frame.sparkSession.read.schema(frame.schema).parquet(path)
    found.scratch_folder = path
    return found


def discard(*frames: DataFrame) -> None:
    """Delete the folders that ``saved`` wrote for these frames, once all that reads them has been saved itself."""
    for frame in frames:
        spark = frame.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(frame.scratch_folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def remainder(column: str, divisor: int):
    """CRC-32 of an identifier written as text, modulo ``divisor``: a fixed fold for held-out rows."""
    return F.crc32(F.col(column).cast("string")) % divisor
