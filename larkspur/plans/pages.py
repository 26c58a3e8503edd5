"""Jobs over hourly page-view counts."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions.expressions import file_hour
from larkspur.operators import inference
from larkspur.operators.ranking import ordered_positions, top_ties
from larkspur.sources.tables import read_table

LOG = logging.getLogger(__name__)

FIRST_HOUR_FILE = "pagecounts-20160801-120000"
SECOND_HOUR_FILE = "pagecounts-20160801-130000"

# Fields of one line of an hourly page-count file, space separated.
PAGECOUNT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("language", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("views", T.StringType()),
        T.StructField("bytes", T.StringType()),
    ]
)


def read_pagecounts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly page-count text files: 'language title views bytes' lines, tagged with their file name.

    Quoting is off, so a title that starts with '"' stays one field; a number
    field that is empty or not numeric becomes null.
    """
    raw = (
        spark.read.schema(PAGECOUNT_LINE_SCHEMA)
        .option("sep", " ")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "\u0001")
        .csv(folder)
    )
    return raw.select(
        F.col("_metadata.file_name").alias("hour_file"),
        "language",
        "title",
        F.col("views").try_cast("long").alias("views"),
        F.col("bytes").try_cast("long").alias("bytes"),
    )


def read_pagecount_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pagecounts")


def english_pages(pagecounts: DataFrame, language: str = "en") -> DataFrame:
    """One language's rows without the main page and special pages (case-sensitive)."""
    return pagecounts.where(
        (F.col("language") == language)
        & (F.col("title") != "Main_Page")
        & ~F.col("title").startswith("Special:")
    )


def top_page_per_hour(pagecounts: DataFrame) -> DataFrame:
    """Most viewed English page of each hour, all ties kept."""
    pages = english_pages(pagecounts).select(file_hour("hour_file").alias("hour"), "title", "views")
    return top_ties(pages, ["hour"], "views").select("hour", "title", "views")


TOP_PAGE_PER_HOUR_SQL = """
WITH p AS (
  SELECT regexp_extract(hour_file, 'pagecounts-([0-9]{8}-[0-9]{2})', 1) AS hour, title, views
  FROM pagecounts
  WHERE language = 'en' AND title <> 'Main_Page' AND NOT starts_with(title, 'Special:') AND views IS NOT NULL),
m AS (SELECT hour, max(views) AS views FROM p GROUP BY hour)
SELECT p.hour, p.title, p.views FROM p JOIN m USING (hour, views)
"""


def write_top_pages(top: DataFrame, path: str) -> None:
    top.orderBy("hour", "title").write.csv(path)


def top_page_per_hour_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_page_per_hour(read_pagecount_table(spark, folder))


def trending_pages(pagecounts: DataFrame, top: int = 10) -> DataFrame:
    """The English pages whose views rose most since the same hour of the day before, ranked within each hour.

    A page absent a day earlier rose from 0. Hours for which there is no
    earlier hour at all are left out; equal rises rank by title.
    """
    hour = file_hour("hour_file")
    views = english_pages(pagecounts).where(F.col("views").isNotNull())
    views = views.groupBy(hour.alias("hour"), "title").agg(F.sum("views").alias("views"))
    # The calendar day moves on, so no time zone is involved.
    day = F.date_add(F.to_date(F.substring("hour", 1, 8), "yyyyMMdd"), 1)
    a_day_later = F.concat(F.date_format(day, "yyyyMMdd"), F.substring("hour", 9, 3))
    before = views.select(a_day_later.alias("hour"), "title", F.col("views").alias("views_before"))
    reported = pagecounts.select(hour.alias("hour")).distinct().select(a_day_later.alias("hour"))
    risen = (
        views.join(reported, "hour", "leftsemi")
        .join(before, ["hour", "title"], "left")
        .select("hour", "title", "views", F.coalesce("views_before", F.lit(0)).alias("views_before"))
        .withColumn("rise", F.col("views") - F.col("views_before"))
        .where("rise > 0")
    )
    order = Window.partitionBy("hour").orderBy(F.col("rise").desc(), "title")
    ranked = risen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("hour", "rank", "title", "views", "views_before", "rise")


TRENDING_PAGES_SQL = """
WITH f AS (SELECT strptime(regexp_extract(hour_file, '([0-9]{8}-[0-9]{2})', 1), '%Y%m%d-%H') AS moment, * FROM pagecounts),
v AS (SELECT moment, title, sum(views)::BIGINT AS views FROM f
      WHERE language = 'en' AND title <> 'Main_Page' AND NOT starts_with(title, 'Special:') AND views IS NOT NULL
      GROUP BY ALL),
r AS (SELECT v.moment, v.title, v.views, coalesce(b.views, 0) AS views_before, v.views - coalesce(b.views, 0) AS rise
      FROM v LEFT JOIN v b ON b.title = v.title AND b.moment = v.moment - INTERVAL 1 DAY
      WHERE v.moment - INTERVAL 1 DAY IN (SELECT moment FROM f)),
n AS (SELECT *, row_number() OVER (PARTITION BY moment ORDER BY rise DESC, title)::INT AS rank FROM r WHERE rise > 0)
SELECT strftime(moment, '%Y%m%d-%H') AS hour, rank, title, views, views_before, rise FROM n WHERE rank <= 10
"""


def trending_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    return trending_pages(read_pagecount_table(spark, folder))


def page_rank_distribution(pagecounts: DataFrame) -> DataFrame:
    """Every row's 0-based rank by views within its hour file (ties by language, then title).

    Hour files are few and each grows with the data, so a window per file
    would put a whole hour into one task; instead the rows are range-sorted
    across all tasks and numbered with per-task offsets.
    """
    rows = pagecounts.where(F.col("views").isNotNull()).select("hour_file", "language", "title", "views")
    ranked = ordered_positions(
        rows,
        [F.col("views").desc(), F.col("language").asc(), F.col("title").asc()],
        key="hour_file",
        name="rank",
    )
    return ranked.select("hour_file", "rank", "language", "title", "views")


PAGE_RANK_DISTRIBUTION_SQL = """
SELECT hour_file,
       (row_number() OVER (PARTITION BY hour_file ORDER BY views DESC, language, title) - 1)::BIGINT AS rank,
       language, title, views
FROM pagecounts WHERE views IS NOT NULL
"""


def page_rank_distribution_query(spark: SparkSession, folder: str) -> DataFrame:
    return page_rank_distribution(read_pagecount_table(spark, folder))


def page_hour_comparison(
    pagecounts: DataFrame, first: str = FIRST_HOUR_FILE, second: str = SECOND_HOUR_FILE
) -> DataFrame:
    """Views of each page of the first hour file beside its views in the second one."""
    a = pagecounts.where(F.col("hour_file") == first).select(
        "language", "title", F.col("views").alias("views_first")
    )
    b = pagecounts.where(F.col("hour_file") == second).select(
        "language", "title", F.col("views").alias("views_second")
    )
    return a.join(b, on=["language", "title"], how="left")


PAGE_HOUR_COMPARISON_SQL = f"""
SELECT a.language, a.title, a.views AS views_first, b.views AS views_second
FROM (SELECT * FROM pagecounts WHERE hour_file = '{FIRST_HOUR_FILE}') a
LEFT JOIN (SELECT * FROM pagecounts WHERE hour_file = '{SECOND_HOUR_FILE}') b
  ON a.language = b.language AND a.title = b.title
"""


def page_hour_comparison_query(spark: SparkSession, folder: str) -> DataFrame:
    return page_hour_comparison(read_pagecount_table(spark, folder))


def language_views_anova(pagecounts: DataFrame) -> DataFrame:
    """One-way ANOVA of page views across languages."""
    res = inference.anova_oneway(pagecounts, "language", "views")
    return res.select(
        "k", "n", F.col("statistic").alias("f_statistic"), "df_between", "df_within", "p_value"
    )


LANGUAGE_VIEWS_ANOVA_SQL = """
WITH g AS (SELECT language, count(views) AS n, avg(views) AS m, var_pop(views) AS v
           FROM pagecounts WHERE views IS NOT NULL GROUP BY language),
t AS (SELECT count(*) AS k, sum(n) AS n, sum(n * m) / sum(n) AS gm, sum(n * v) AS ssw FROM g)
SELECT t.k::BIGINT AS k, t.n::BIGINT AS n,
       CASE WHEN t.k >= 2 AND t.n > t.k THEN (sum(g.n * (g.m - t.gm) * (g.m - t.gm)) / (t.k - 1)) / (t.ssw / (t.n - t.k)) END AS f_statistic,
       (t.k - 1)::BIGINT AS df_between, (t.n - t.k)::BIGINT AS df_within
FROM g, t GROUP BY t.k, t.n, t.gm, t.ssw
"""


def language_views_anova_query(spark: SparkSession, folder: str) -> DataFrame:
    return language_views_anova(read_pagecount_table(spark, folder))


def language_views_comparison(pagecounts: DataFrame) -> DataFrame:
    """Tukey HSD between every pair of languages' mean views."""
    return inference.tukey_hsd(pagecounts, "language", "views")


def language_views_comparison_query(spark: SparkSession, folder: str) -> DataFrame:
    """Reports the p-value of the one-way ANOVA to the log, then compares the pairs."""
    pagecounts = read_pagecount_table(spark, folder)
    LOG.warning("one-way ANOVA of views across languages: p = %s", language_views_anova(pagecounts).first()["p_value"])
    return language_views_comparison(pagecounts)


# ---------------------------------------------------------------- daily views


def one_spelling(title: Column) -> Column:
    """A page title with its percent codes decoded once, underscores for spaces and a capital first letter.

    A '%' that starts no code is ordinary text. Codes stay as written where
    their bytes would not be valid UTF-8. The first letter stays small when its
    capital takes several letters.
    """
    pieces = F.regexp_extract_all(title, F.lit(r"%[0-9A-Fa-f]{2}|[^%]+|%"), F.lit(0))
    is_code = lambda piece: piece.startswith("%") & (F.length(piece) == 3)
    digits = F.transform(pieces, lambda piece: F.when(is_code(piece), F.substring(piece, 2, 2)).otherwise(F.hex(piece)))
    decoded = F.unhex(F.array_join(digits, "")).cast("string")
    plain = F.when(title.contains("%"), F.coalesce(F.try_validate_utf8(decoded), title)).otherwise(title)
    plain = F.translate(plain, " ", "_")
    capital = F.upper(F.substring(plain, 1, 1))
    return F.when(F.length(capital) == 1, F.concat(capital, F.substring(plain, 2, 2**31 - 1))).otherwise(plain)


def page_daily_views(pagecounts: DataFrame) -> DataFrame:
    """Views of each page and day, all spellings of its title together, and how many spellings there were.

    Hours are added up first, so each written title is brought to its one
    spelling once a day. Rows without views are left out.
    """
    day = F.to_date(F.regexp_extract("hour_file", r"-(\d{8})-", 1), "yyyyMMdd").alias("date")
    written_titles = (
        pagecounts.where(F.col("views").isNotNull()).groupBy(day, "language", "title").agg(F.sum("views").alias("views"))
    )
    return written_titles.groupBy("date", "language", one_spelling(F.col("title")).alias("title")).agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("spellings")
    )


PAGE_DAILY_VIEWS_SQL = """
WITH p AS (SELECT strptime(hour_file[12:19], '%Y%m%d')::DATE AS date, language, title, views,
                  regexp_extract_all(title, '%[0-9A-Fa-f]{2}|[^%]+|%') AS pieces
           FROM pagecounts WHERE views IS NOT NULL),
d AS (SELECT *, replace(coalesce(TRY(decode(unhex(array_to_string(list_transform(pieces,
                  lambda x: CASE WHEN length(x) = 3 AND x[1] = '%' THEN x[2:] ELSE hex(x) END), '')))), title), ' ', '_') AS plain
      FROM p)
SELECT date, language, upper(plain[1]) || plain[2:] AS title, sum(views)::BIGINT AS views, count(DISTINCT title)::BIGINT AS spellings
FROM d GROUP BY date, language, upper(plain[1]) || plain[2:]
"""


def page_daily_views_query(spark: SparkSession, folder: str) -> DataFrame:
    return page_daily_views(read_pagecount_table(spark, folder))


def write_pagecount_files(pagecounts: DataFrame, folder: str) -> None:
    """Write rows as 'language title views bytes' lines, one folder per hour file."""
    line = F.concat_ws(
        " ",
        "language",
        "title",
        F.coalesce(F.col("views").cast("string"), F.lit("")),
        F.coalesce(F.col("bytes").cast("string"), F.lit("")),
    )
    pagecounts.select("hour_file", line.alias("value")).repartition("hour_file").write.partitionBy("hour_file").text(folder)
