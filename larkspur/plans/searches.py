"""A/B test of a search design, and a bucketed summary of the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import inference
from larkspur.sources.tables import read_table


def assign_design(searches: DataFrame) -> DataFrame:
    """Even uid saw the old design, odd uid the new one; ``used`` means searched at least once."""
    return searches.withColumn(
        "design", F.when(F.pmod(F.col("uid"), F.lit(2)) == 0, "old").otherwise("new")
    ).withColumn("used", F.col("search_count") > 0)


def search_ab_report(searches: DataFrame) -> DataFrame:
    """Chi-square on use and Mann-Whitney on search counts, for all users and for instructors.

    Each user row is tagged with every segment it belongs to, so both
    segments are tested in one pass of each test. There are always four rows;
    a segment without users has nulls.
    """
    tagged = assign_design(searches).withColumn(
        "segment",
        F.explode(
            F.when(F.col("is_instructor"), F.array(F.lit("all_users"), F.lit("instructors"))).otherwise(
                F.array(F.lit("all_users"))
            )
        ),
    )
    chi = inference.chi_square_independence(tagged, "design", "used", by="segment").select(
        F.concat("segment", F.lit("_used")).alias("test"), "statistic", "p_value"
    )
    mwu = inference.mann_whitney(
        tagged.withColumn("search_count", F.col("search_count").cast("double")),
        "design",
        "search_count",
        "old",
        by="segment",
    ).select(F.concat("segment", F.lit("_searches")).alias("test"), "statistic", "p_value")
    tests = [f"{segment}_{measure}" for segment in ("all_users", "instructors") for measure in ("used", "searches")]
    every = searches.sparkSession.createDataFrame([(t,) for t in tests], "test string")
    return every.join(chi.unionByName(mwu), "test", "left")


def search_ab_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return search_ab_report(read_table(spark, folder, "searches"))


def search_buckets(searches: DataFrame, buckets: int = 10) -> DataFrame:
    """Total searches, mean logins and user count per uid remainder."""
    return searches.groupBy((F.col("uid") % buckets).alias("bucket")).agg(
        F.sum("search_count").alias("total_searches"),
        F.avg("login_count").alias("mean_logins"),
        F.count(F.lit(1)).alias("n"),
    )


SEARCH_BUCKETS_SQL = """
SELECT (uid % 10)::BIGINT AS bucket, sum(search_count)::BIGINT AS total_searches,
       avg(login_count) AS mean_logins, count(*)::BIGINT AS n
FROM searches GROUP BY 1
"""


def write_search_buckets(buckets: DataFrame, path: str) -> None:
    """CSV sorted by bucket in at most two files (the result has at most ten rows)."""
    buckets.orderBy("bucket").coalesce(2).write.csv(path)


def search_buckets_query(spark: SparkSession, folder: str) -> DataFrame:
    return search_buckets(read_table(spark, folder, "searches"))
