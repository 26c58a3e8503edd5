"""Jobs over the community comment dump.

Every job takes the comments as a DataFrame (``read_comments`` reads them
with the declared schema) so the same logic runs on Parquet, on JSON lines or
on a stream of files. The ``*_query`` functions take a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.expressions import (
    RATING_BANDS,
    SECONDS_PER_YEAR,
    TOKEN_SEPARATORS,
    epoch_seconds_text_to_ts,
    first_rating,
    is_weekday,
    rating_band,
)
from larkspur.operators import inference
from larkspur.operators.aggregates import equal_width_histogram, shares_with_empty_levels
from larkspur.session import written
from larkspur.sources.tables import COMMENTS_SCHEMA, read_table

MAX_RATING = 25.0


def read_comments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "comments")


def read_comments_json(spark: SparkSession, path: str) -> DataFrame:
    """Comments from a folder of JSON lines (plain or gzip), with the declared schema."""
    return spark.read.schema(COMMENTS_SCHEMA).json(path)


# ---------------------------------------------------------------- newest crawl

LATEST_COLUMNS = ["id", "retrieved_on", "score", "subreddit", "author", "created_utc", "parent_id", "body"]


def comment_latest(comments: DataFrame) -> DataFrame:
    """The newest crawl of every comment, whole: the latest retrieved_on, then the highest score.

    A missing value counts as lowest. Further ties go by the remaining
    columns, so the result does not depend on the order of rows.
    """
    row = F.struct(*LATEST_COLUMNS[1:])
    return comments.groupBy("id").agg(F.max(row).alias("_row")).select("id", "_row.*")


COMMENT_LATEST_SQL = f"""
SELECT {", ".join(LATEST_COLUMNS)} FROM comments
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in LATEST_COLUMNS[1:])}) = 1
"""


def comment_latest_query(spark: SparkSession, folder: str) -> DataFrame:
    return comment_latest(read_comments(spark, folder))


# ---------------------------------------------------------------- averages


def subreddit_averages(comments: DataFrame) -> DataFrame:
    """Mean and number of non-null scores per community (a null community is its own group)."""
    return comments.groupBy("subreddit").agg(
        F.avg("score").alias("average_score"), F.count("score").alias("n")
    )


def write_subreddit_averages(averages: DataFrame, by_name_path: str, by_score_path: str) -> None:
    """Write the averages twice as header-less CSV: by community name and by mean score, highest first."""
    averages.orderBy("subreddit").write.csv(by_name_path)
    averages.orderBy(F.col("average_score").desc(), "subreddit").write.csv(by_score_path)


SUBREDDIT_AVERAGES_SQL = """
SELECT subreddit, avg(score)::DOUBLE AS average_score, count(score)::BIGINT AS n
FROM comments GROUP BY subreddit
"""


def subreddit_averages_query(spark: SparkSession, folder: str) -> DataFrame:
    return subreddit_averages(read_comments(spark, folder))


# ---------------------------------------------------------------- best relative comment


def best_relative_comment(comments: DataFrame) -> DataFrame:
    """Comments whose score divided by their community's mean score is the highest in the community.

    A community's best relative score is its maximum score over its (positive)
    mean, so one aggregation gives both numbers; the comments are then
    matched on (community, maximum score). The aggregate has one row per
    community, which adaptive execution broadcasts when it is small, and the
    equi-join on two keys spreads a hot community over many tasks otherwise.
    """
    scored = comments.where(F.col("subreddit").isNotNull() & F.col("score").isNotNull()).select(
        "subreddit", "author", "score"
    )
    stats = (
        scored.groupBy("subreddit")
        .agg(F.avg("score").alias("_mean"), F.max("score").alias("score"))
        .where(F.col("_mean") > 0)
    )
    best = scored.join(stats, on=["subreddit", "score"])
    return best.select("subreddit", "author", (F.col("score") / F.col("_mean")).alias("rel_score"))


BEST_RELATIVE_COMMENT_SQL = """
WITH s AS (SELECT subreddit, author, score FROM comments WHERE subreddit IS NOT NULL AND score IS NOT NULL),
m AS (SELECT subreddit, avg(score) AS mean FROM s GROUP BY subreddit HAVING avg(score) > 0),
r AS (SELECT s.subreddit, s.author, s.score / m.mean AS rel_score FROM s JOIN m USING (subreddit)),
b AS (SELECT subreddit, max(rel_score) AS best FROM r GROUP BY subreddit)
SELECT r.subreddit, r.author, r.rel_score FROM r JOIN b ON r.subreddit = b.subreddit AND r.rel_score = b.best
"""


def best_relative_comment_query(spark: SparkSession, folder: str) -> DataFrame:
    return best_relative_comment(read_comments(spark, folder))


def write_best_relative(best: DataFrame, path: str) -> None:
    best.write.json(path)


# ---------------------------------------------------------------- score lists


def subreddit_score_lists(comments: DataFrame) -> DataFrame:
    """Each community's non-null scores as one ascending list.

    Scores are first counted per (community, score) with map-side partial
    aggregation, so the shuffle carries one row per distinct score rather than
    one per comment; only the final list itself holds every value.
    """
    rows = comments.where(F.col("subreddit").isNotNull()).select("subreddit", "score")
    counts = rows.groupBy("subreddit", "score").agg(F.count(F.lit(1)).alias("_c"))
    lists = counts.groupBy("subreddit").agg(
        F.array_sort(
            F.collect_list(F.when(F.col("score").isNotNull(), F.struct("score", "_c")))
        ).alias("_pairs")
    )
    scores = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["score"], p["_c"].cast("int"))))
    return lists.select(
        "subreddit",
        scores.alias("scores"),
        F.aggregate("_pairs", F.lit(0).cast("long"), lambda acc, p: acc + p["_c"]).alias("n_rows"),
    )


SUBREDDIT_SCORE_LISTS_SQL = """
SELECT subreddit,
       coalesce(list(score ORDER BY score) FILTER (WHERE score IS NOT NULL), []::BIGINT[]) AS scores,
       count(score)::BIGINT AS n_rows
FROM comments WHERE subreddit IS NOT NULL GROUP BY subreddit
"""


def subreddit_score_lists_query(spark: SparkSession, folder: str) -> DataFrame:
    return subreddit_score_lists(read_comments(spark, folder))


# ---------------------------------------------------------------- word count


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of every lower-cased word, splitting at runs of ASCII whitespace and punctuation."""
    words = lines.select(F.explode(F.split(F.lower(F.col(text)), TOKEN_SEPARATORS)).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def community_keywords(comments: DataFrame, top: int = 10) -> DataFrame:
    """The words that set each community apart: frequent there, used in few other communities.

    The score is the word's count times the logarithm of the share of
    communities (those with any word) that use it, inverted. A word that all
    of them use scores 0 and is left out. Equal scores rank by word.
    """
    written = comments.where(F.col("subreddit").isNotNull()).select("subreddit", F.lower("body").alias("body"))
    words = written.select("subreddit", F.explode(F.split("body", TOKEN_SEPARATORS)).alias("word")).where("word != ''")
    counts = words.groupBy("subreddit", "word").agg(F.count(F.lit(1)).alias("count"))
    counts = counts.withColumn("communities", F.count(F.lit(1)).over(Window.partitionBy("word")))
    # A body holds a word if any character of it separates nothing.
    total = written.where(F.col("body").rlike(r"[^\s\p{Punct}]")).agg(F.count_distinct("subreddit").alias("total"))
    scored = counts.crossJoin(F.broadcast(total)).where("communities < total")
    scored = scored.withColumn("score", F.col("count") * F.log(F.col("total") / F.col("communities")))
    order = Window.partitionBy("subreddit").orderBy(F.col("score").desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("subreddit", "rank", "word", "count", "communities", "score")


COMMUNITY_KEYWORDS_SQL = r"""
WITH w AS (SELECT subreddit, unnest(regexp_split_to_array(lower(body), '[ \t\n\r\x0B\f!-/:-@\[-`{-~]+')) AS word
           FROM comments WHERE subreddit IS NOT NULL),
c AS (SELECT subreddit, word, count(*)::BIGINT AS count FROM w WHERE word <> '' GROUP BY ALL),
d AS (SELECT word, count(*)::BIGINT AS communities FROM c GROUP BY word),
s AS (SELECT *, count * ln((SELECT count(DISTINCT subreddit) FROM c)::DOUBLE / communities) AS score FROM c JOIN d USING (word)),
n AS (SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, word)::INT AS rank FROM s WHERE score > 0)
SELECT subreddit, rank, word, count, communities, score FROM n WHERE rank <= 10
"""


def community_keywords_query(spark: SparkSession, folder: str) -> DataFrame:
    return community_keywords(read_comments(spark, folder))


def write_word_count(counts: DataFrame, path: str) -> None:
    counts.orderBy(F.col("count").desc(), "word").write.csv(path, compression="none")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line (column ``value``)."""
    return spark.read.text(path)


# Lower-cased bodies split at runs of ASCII whitespace (including vertical tab)
# or ASCII punctuation; empty pieces dropped.
COMMENT_WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(lower(body), '[ \t\n\r\x0B\f!-/:-@\[-`{-~]+')) AS word FROM comments)
WHERE word <> ''
GROUP BY word
"""


def comment_word_count_query(spark: SparkSession, folder: str) -> DataFrame:
    bodies = read_comments(spark, folder).select(F.col("body").alias("value"))
    return word_count(bodies, "value")


# ---------------------------------------------------------------- ratings


def comment_ratings(comments: DataFrame, max_rating: float = MAX_RATING) -> DataFrame:
    """The first 'N/10' rating of each comment with its creation instant; none or above the limit drop."""
    rated = comments.select(
        "id",
        epoch_seconds_text_to_ts("created_utc").alias("created"),
        first_rating("body").alias("rating"),
    )
    return rated.where(
        F.col("created").isNotNull() & F.col("rating").isNotNull() & (F.col("rating") <= max_rating)
    )


COMMENT_RATINGS_SQL = """
SELECT id, to_timestamp(TRY_CAST(created_utc AS BIGINT)) AS created,
       TRY_CAST(regexp_extract(body, '([0-9]+(\\.[0-9]+)?)/10', 1) AS DOUBLE) AS rating
FROM comments
WHERE TRY_CAST(created_utc AS BIGINT) IS NOT NULL
  AND regexp_matches(body, '[0-9]+(\\.[0-9]+)?/10')
  AND TRY_CAST(regexp_extract(body, '([0-9]+(\\.[0-9]+)?)/10', 1) AS DOUBLE) <= 25
"""


def comment_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    return comment_ratings(read_comments(spark, folder))


def rating_trend(ratings: DataFrame) -> DataFrame:
    """Least-squares trend of rating against years since the earliest rated comment.

    One aggregation pass: the line is fitted on epoch seconds (Spark's
    regression aggregates are centred, so no precision is lost) and then
    re-expressed per year from the earliest instant.
    """
    t = F.unix_micros("created").cast("double") / 1e6
    extent = {"rows": F.count(F.lit(1)), "first_created": F.min("created"), "last_created": F.max("created")}
    both = inference.linear_trend(ratings.select(t.alias("t"), "rating", "created"), "t", "rating", also=extent)
    t0 = F.unix_micros("first_created").cast("double") / 1e6
    return both.select(
        F.col("rows").alias("n"),
        "first_created",
        "last_created",
        (F.col("slope") * SECONDS_PER_YEAR).alias("slope"),
        (F.col("intercept") + F.col("slope") * t0).alias("intercept"),
        "r",
        "r_squared",
        "p_value",
    )


def rating_trend_query(spark: SparkSession, folder: str) -> DataFrame:
    return rating_trend(comment_ratings(read_comments(spark, folder)))


RATING_TREND_SQL = f"""
WITH r AS ({COMMENT_RATINGS_SQL}),
x AS (SELECT rating AS y, (epoch(created) - epoch(min(created) OVER ())) / {SECONDS_PER_YEAR} AS x, created FROM r)
SELECT count(*)::BIGINT AS n, min(created) AS first_created, max(created) AS last_created,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 THEN corr(y, x) END AS r,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 THEN corr(y, x) * corr(y, x) END AS r_squared
FROM x
"""


def rating_residuals(ratings: DataFrame) -> DataFrame:
    """Fitted rating and residual of every rated comment, from the one-row trend."""
    trend = rating_trend(ratings).select("first_created", "slope", "intercept")
    years = (F.unix_micros("created") - F.unix_micros("first_created")).cast("double") / 1e6 / SECONDS_PER_YEAR
    joined = ratings.crossJoin(F.broadcast(trend)).withColumn("elapsed_years", years)
    pred = F.col("intercept") + F.col("slope") * F.col("elapsed_years")
    return joined.select(
        "id",
        "created",
        "elapsed_years",
        "rating",
        pred.alias("prediction"),
        (F.col("rating") - pred).alias("residual"),
    )


RATING_RESIDUALS_SQL = f"""
WITH r AS ({COMMENT_RATINGS_SQL}),
x AS (SELECT id, created, rating,
             (epoch_us(created) - min(epoch_us(created)) OVER ()) / 1e6 / (365.25 * 86400) AS elapsed_years
      FROM r),
fit AS (SELECT CASE WHEN count(*) >= 3 AND count(DISTINCT elapsed_years) > 1
                    THEN regr_slope(rating, elapsed_years) END AS slope,
               CASE WHEN count(*) >= 3 AND count(DISTINCT elapsed_years) > 1
                    THEN regr_intercept(rating, elapsed_years) END AS intercept
        FROM x)
SELECT id, created, elapsed_years, rating, intercept + slope * elapsed_years AS prediction,
       rating - (intercept + slope * elapsed_years) AS residual
FROM x, fit
"""


def rating_residuals_query(spark: SparkSession, folder: str) -> DataFrame:
    return rating_residuals(comment_ratings(read_comments(spark, folder)))


def rating_band_mix(ratings: DataFrame) -> DataFrame:
    """Share of each rating band within each UTC calendar year; empty bands kept as 0."""
    label, _ = rating_band("rating")
    utc_date = F.date_from_unix_date(F.floor(F.unix_seconds("created") / 86400).cast("int"))
    banded = ratings.select(F.year(utc_date).alias("year"), label.alias("band"))
    mix = shares_with_empty_levels(banded, "year", RATING_BANDS, "band", "band_order")
    return mix.select("year", "band", "band_order", "n", "share")


RATING_BAND_MIX_SQL = f"""
WITH r AS ({COMMENT_RATINGS_SQL}),
b AS (SELECT year(created)::INT AS year,
             CASE WHEN rating <= 10 THEN '10 or lower' WHEN rating <= 11 THEN '11' WHEN rating <= 12 THEN '12'
                  WHEN rating <= 13 THEN '13' ELSE 'Above 13' END AS band FROM r),
bands AS (SELECT * FROM (VALUES ('10 or lower', 0), ('11', 1), ('12', 2), ('13', 3), ('Above 13', 4)) t(band, band_order)),
years AS (SELECT DISTINCT year FROM b),
c AS (SELECT year, band, count(*) AS n FROM b GROUP BY year, band)
SELECT y.year, bands.band, bands.band_order::INT AS band_order, coalesce(c.n, 0)::BIGINT AS n,
       100.0 * coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY y.year) AS share
FROM years y CROSS JOIN bands LEFT JOIN c ON c.year = y.year AND c.band = bands.band
"""


def rating_band_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    return rating_band_mix(comment_ratings(read_comments(spark, folder)))


def rating_residual_histogram(ratings: DataFrame, bins: int = 50) -> DataFrame:
    """Residuals of the trend in equal bins; the rated comments are kept, so that the dump is read once."""
    ratings = written(ratings, "ratings")
    return equal_width_histogram(rating_residuals(ratings), "residual", bins)


RATING_RESIDUAL_HISTOGRAM_SQL = f"""
WITH r AS ({RATING_RESIDUALS_SQL}),
v AS (SELECT residual AS v FROM r WHERE residual IS NOT NULL AND NOT isnan(residual)),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
c AS (SELECT least(floor((v.v - b.lo) / ((b.hi - b.lo) / 50)), 49)::INT AS bin, count(*) AS n FROM v, b GROUP BY 1),
g AS (SELECT range::INT AS bin FROM range(0, 50))
SELECT g.bin, b.lo + g.bin * ((b.hi - b.lo) / 50) AS lower,
       CASE WHEN g.bin = 49 THEN b.hi ELSE b.lo + (g.bin + 1) * ((b.hi - b.lo) / 50) END AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
"""


def rating_residual_histogram_query(spark: SparkSession, folder: str) -> DataFrame:
    return rating_residual_histogram(comment_ratings(read_comments(spark, folder)))


# ---------------------------------------------------------------- weekday and weekend


def daily_comment_counts(comments: DataFrame, years=(2012, 2013), by=("subreddit",)) -> DataFrame:
    """Distinct comment ids per UTC date (and per ``by``), flagged weekday or weekend."""
    secs = F.col("created_utc").try_cast("long")
    dated = comments.select(
        *by, "id", F.date_from_unix_date(F.floor(secs / 86400).cast("int")).alias("date")
    ).where(F.col("date").isNotNull())
    dated = dated.where(F.year("date").isin(list(years)))
    for k in by:
        dated = dated.where(F.col(k).isNotNull())
    daily = dated.groupBy(*by, "date").agg(F.count_distinct("id").alias("comment_count"))
    return daily.withColumn("weekday", is_weekday("date"))


def weekday_cohort(comments: DataFrame, subreddit: str = "northwoods", years=(2012, 2013)) -> DataFrame:
    one = comments.where(F.col("subreddit") == subreddit)
    return daily_comment_counts(one, years, by=()).select("date", "comment_count", "weekday")


WEEKDAY_COHORT_SQL = """
SELECT to_timestamp(TRY_CAST(created_utc AS BIGINT))::DATE AS date, count(DISTINCT id)::BIGINT AS comment_count,
       isodow(to_timestamp(TRY_CAST(created_utc AS BIGINT))::DATE) <= 5 AS weekday
FROM comments
WHERE subreddit = 'northwoods' AND TRY_CAST(created_utc AS BIGINT) IS NOT NULL
  AND year(to_timestamp(TRY_CAST(created_utc AS BIGINT))::DATE) IN (2012, 2013)
GROUP BY 1, 3
"""


def weekday_cohort_query(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_cohort(read_comments(spark, folder))


def weekly_means(daily: DataFrame, by=()) -> DataFrame:
    """Mean daily count per ISO year, ISO week and weekday flag."""
    return daily.groupBy(
        *by,
        F.extract(F.lit("YEAROFWEEK"), F.col("date")).cast("int").alias("iso_year"),
        F.weekofyear("date").cast("int").alias("iso_week"),
        "weekday",
    ).agg(F.avg("comment_count").alias("mean_count"), F.count(F.lit(1)).alias("n_days"))


WEEKLY_COMMENT_MEANS_SQL = f"""
WITH d AS ({WEEKDAY_COHORT_SQL})
SELECT isoyear(date)::INT AS iso_year, week(date)::INT AS iso_week, weekday,
       avg(comment_count) AS mean_count, count(*)::BIGINT AS n_days
FROM d GROUP BY 1, 2, 3
"""


def weekly_comment_means_query(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_means(weekday_cohort(read_comments(spark, folder)))


TEST_NAMES = [
    "initial_ttest",
    "initial_weekday_normality",
    "initial_weekend_normality",
    "initial_levene",
    "transformed_weekday_normality",
    "transformed_weekend_normality",
    "transformed_levene",
    "weekly_weekday_normality",
    "weekly_weekend_normality",
    "weekly_levene",
    "weekly_ttest",
    "utest",
]


def weekend_tests(daily: DataFrame, by=()) -> DataFrame:
    """The twelve weekday-against-weekend tests, for every value of ``by`` at once.

    Raw counts: pooled t test, normality of each sample, Levene, Mann-Whitney.
    Square roots: normality of each sample, Levene. Weekly means: normality of
    each sample, Levene, t test. The three variants are stacked with a
    ``variant`` column, so each kind of test is one grouped aggregation over
    all variants (and both samples) at once. The daily table (one row per
    group and day) is materialised once, so the comments are read once.
    """
    by = list(by)
    daily = daily.checkpoint(eager=True)
    raw = daily.select(*by, "weekday", F.col("comment_count").cast("double").alias("v"))
    weekly = weekly_means(daily, by).select(*by, "weekday", F.col("mean_count").alias("v"))
    variants = (
        raw.withColumn("variant", F.lit("initial"))
        .unionByName(raw.select(*by, "weekday", F.sqrt("v").alias("v")).withColumn("variant", F.lit("transformed")))
        .unionByName(weekly.withColumn("variant", F.lit("weekly")))
    )
    keys = [*by, "variant"]
    sample = F.when(F.col("weekday"), F.lit("weekday")).otherwise(F.lit("weekend"))
    normality = inference.normality_test(variants, "v", [*keys, "weekday"]).select(
        *by, F.concat_ws("_", "variant", sample, F.lit("normality")).alias("test"), "statistic", "p_value"
    )
    levene = inference.levene_median(variants, "weekday", "v", keys).select(
        *by, F.concat("variant", F.lit("_levene")).alias("test"), "statistic", "p_value"
    )
    ttest = inference.t_test_pooled(variants.where(F.col("variant") != "transformed"), "weekday", "v", True, keys).select(
        *by, F.concat("variant", F.lit("_ttest")).alias("test"), "statistic", "p_value"
    )
    utest = inference.mann_whitney(raw, "weekday", "v", True, by).select(
        *by, F.lit("utest").alias("test"), "statistic", "p_value"
    )
    out = normality.unionByName(levene).unionByName(ttest).unionByName(utest)
    if not by:
        return out
    # A group that lacks one sample entirely drops out of some tests; keep
    # its twelve rows with null results.
    spark = daily.sparkSession
    names = spark.createDataFrame([(n,) for n in TEST_NAMES], "test string")
    grid = daily.select(*by).distinct().crossJoin(F.broadcast(names))
    return grid.join(out, on=[*by, "test"], how="left")


def weekend_comment_tests(comments: DataFrame, subreddit: str = "northwoods") -> DataFrame:
    tests = weekend_tests(weekday_cohort(comments, subreddit))
    names = comments.sparkSession.createDataFrame([(n,) for n in TEST_NAMES], "test string")
    return names.join(tests, on="test", how="left")


def weekend_comment_tests_query(spark: SparkSession, folder: str) -> DataFrame:
    return weekend_comment_tests(read_comments(spark, folder))


def weekend_tests_by_community(comments: DataFrame, years=(2012, 2013)) -> DataFrame:
    daily = daily_comment_counts(comments, years, by=("subreddit",))
    return weekend_tests(daily, ("subreddit",)).select("subreddit", "test", "statistic", "p_value")


def weekend_tests_by_community_query(spark: SparkSession, folder: str) -> DataFrame:
    return weekend_tests_by_community(read_comments(spark, folder))
