"""Readers of text files that bring no schema: names and types come from the data.

Types are settled over all files before any row is returned, so a file in
which a column happens to be empty or whole does not change the result. That
costs one more pass over the input than a declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A number in plain or scientific notation, or one of the values that no digits can write.
NUMBER = r"^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"


def _instant(name: str) -> Column:
    """ISO-8601 text as an instant; text of another form becomes null."""
    return F.col(name).try_cast("timestamp").alias(name)


def read_json_lines(spark: SparkSession, path: str, time_field: str) -> DataFrame:
    """Rows from a folder of JSON lines, plain or gzip-compressed.

    A field whose numbers are all written without a decimal point is a long;
    one decimal number anywhere makes it a double. ``time_field`` is converted
    from ISO-8601 text, and is null throughout if no line has it. A line that
    is no JSON object has its text in ``_corrupt_record`` and nulls elsewhere.
    """
    rows = spark.read.json(path, samplingRatio=1.0, primitivesAsString=False)
    if time_field not in rows.columns:
        return rows.withColumn(time_field, F.lit(None).cast("timestamp"))
    return rows.select(*[_instant(c) if c == time_field else F.col(f"`{c}`") for c in rows.columns])


def read_csv_with_header(spark: SparkSession, path: str, time_column: str) -> DataFrame:
    """Rows from a folder of CSV files that each start with the same header line.

    A column whose values are all numbers, whole ones included, is a double,
    and so is a column without values; any other is a string. ``time_column``
    is converted from ISO-8601 text. Empty fields are null.
    """
    text = spark.read.csv(path, header=True, inferSchema=False)
    others = [c for c in text.columns if c != time_column]
    if not others:
        return text.select(*[_instant(c) for c in text.columns])
    # One aggregate over all files: has the column a value that is no number?
    wordy = text.agg(*[F.coalesce(F.bool_or(~F.col(f"`{c}`").rlike(NUMBER)), F.lit(False)) for c in others]).first()
    kinds = dict(zip(others, ("string" if words else "double" for words in wordy), strict=True))
    return text.select(*[_instant(c) if c == time_column else F.col(f"`{c}`").cast(kinds[c]).alias(c) for c in text.columns])
