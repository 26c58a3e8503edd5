"""Jobs over web-server access logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.expressions import log_request
from larkspur.operators.inference import pearson
from larkspur.sources.tables import read_table


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Log files as one row per line, in column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _requests(lines: DataFrame, line: str) -> DataFrame:
    """The request of every well-formed line: hostname, bytes, page, time and zone."""
    found = lines.select(log_request(line).alias("request")).where(F.col("request").isNotNull())
    sent = F.col("request.bytes").try_cast("long")
    return found.select(F.col("request.host").alias("hostname"), sent.alias("bytes"), "request.page", "request.time", "request.zone").where(sent.isNotNull())


def parse_access_log(lines: DataFrame, line: str = "line") -> DataFrame:
    """Host and byte count of every line in the exact common log format; other lines drop."""
    return _requests(lines, line).select("hostname", "bytes")


ACCESS_LOG_PARSE_SQL = """
SELECT regexp_extract(line, '^(\\S+) - - \\[\\S+ [+-][0-9]+\\] "[A-Z]+ \\S+ HTTP/[0-9]\\.[0-9]" [0-9]+ ([0-9]+)$', 1) AS hostname,
       TRY_CAST(regexp_extract(line, '^(\\S+) - - \\[\\S+ [+-][0-9]+\\] "[A-Z]+ \\S+ HTTP/[0-9]\\.[0-9]" [0-9]+ ([0-9]+)$', 2) AS BIGINT) AS bytes
FROM access_log
WHERE regexp_full_match(line, '(\\S+) - - \\[\\S+ [+-][0-9]+\\] "[A-Z]+ \\S+ HTTP/[0-9]\\.[0-9]" [0-9]+ ([0-9]+)')
  AND TRY_CAST(regexp_extract(line, '^(\\S+) - - \\[\\S+ [+-][0-9]+\\] "[A-Z]+ \\S+ HTTP/[0-9]\\.[0-9]" [0-9]+ ([0-9]+)$', 2) AS BIGINT) IS NOT NULL
"""


def access_log_parse_query(spark: SparkSession, folder: str) -> DataFrame:
    return parse_access_log(read_table(spark, folder, "access_log"))


def host_totals(parsed: DataFrame) -> DataFrame:
    """Request count and byte total per host."""
    return parsed.groupBy("hostname").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")
    )


HOST_TOTALS_SQL = f"""
SELECT hostname, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes
FROM ({ACCESS_LOG_PARSE_SQL}) GROUP BY hostname
"""


def host_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    return host_totals(parse_access_log(read_table(spark, folder, "access_log")))


def _timed_requests(lines: DataFrame, line: str, pause_s: int) -> DataFrame:
    """Requests with a valid time, ``at`` in epoch seconds, and the slot of ``pause_s`` seconds that it lies in."""
    moment = F.unix_seconds(F.try_to_timestamp(F.concat("time", "zone"), F.lit("dd/MMM/yyyy:HH:mm:ssZ")))
    # Month names are written like Jan, and offsets have four digits.
    usual = F.col("time").rlike("/[A-Z][a-z]{2}/") & (F.length("zone") == 5)
    requests = _requests(lines, line).where(usual).withColumn("at", moment).where(F.col("at").isNotNull())
    return requests.withColumn("slot", F.floor(F.col("at") / pause_s))


def _number_visits(slots: DataFrame, pause_s: int) -> DataFrame:
    """Add the number of the visit that each slot of a host belongs to, from the slot's first and last second."""
    in_time = Window.partitionBy("hostname").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_time) > pause_s, F.lit(True))
    return slots.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(in_time)).drop("begins")


def host_visits(lines: DataFrame, line: str = "line", pause_s: int = 1800) -> DataFrame:
    """Each host's visits: requests in order of time, until it pauses for more than half an hour.

    Lines that are not in the common log format, or whose time is not valid,
    drop. Requests within one half-hour slot always belong together, so they
    are summed first, and a busy host leaves at most 48 rows a day to order.
    """
    slots = _timed_requests(lines, line, pause_s).groupBy("hostname", "slot").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")
    )
    visits = _number_visits(slots, pause_s)
    return visits.groupBy("hostname", "visit").agg(
        F.timestamp_seconds(F.min("first")).alias("started"),
        F.timestamp_seconds(F.max("last")).alias("ended"),
        F.sum("requests").alias("requests"),
        F.sum("bytes").alias("bytes"),
    ).drop("visit")


HOST_VISITS_SQL = f"""
WITH p AS ({ACCESS_LOG_PARSE_SQL.replace("AS bytes", "AS bytes, line")}),
t AS (SELECT hostname, bytes, try_strptime(regexp_extract(line, '\\[([^\\]]+)\\] "', 1), '%d/%b/%Y:%H:%M:%S %z') AS moment FROM p),
g AS (SELECT *, moment - lag(moment) OVER (PARTITION BY hostname ORDER BY moment) > INTERVAL 30 MINUTE AS begins FROM t WHERE moment IS NOT NULL),
v AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY hostname ORDER BY moment) AS visit FROM g)
SELECT hostname, min(moment) AS started, max(moment) AS ended, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes
FROM v GROUP BY hostname, visit
"""


def host_visits_query(spark: SparkSession, folder: str) -> DataFrame:
    return host_visits(read_table(spark, folder, "access_log"))


def site_navigation(lines: DataFrame, line: str = "line", pause_s: int = 1800) -> DataFrame:
    """Where visitors go next: each page with the pages requested after it in the same visit.

    Visits are those of ``host_visits``; requests of the same second are taken
    in order of page. ``visits`` counts the visits that make the move, and
    ``share`` is the move's part of all moves from its page. Requests are
    ordered within one half-hour slot of a host at a time, so a host that
    never rests is spread over tasks; only the steps from slot to slot are
    taken over its whole history.
    """
    requests = _timed_requests(lines, line, pause_s).select("hostname", "slot", "at", "page")
    ends = requests.groupBy("hostname", "slot").agg(F.min(F.struct("at", "page")).alias("head"), F.max(F.struct("at", "page")).alias("tail"))
    ends = ends.select("*", F.col("head.at").alias("first"), F.col("tail.at").alias("last"))
    visits = _number_visits(ends, pause_s)
    in_visit = Window.partitionBy("hostname", "visit").orderBy("slot")
    across = visits.select("hostname", "visit", F.col("tail.page").alias("from_page"), F.lead("head.page").over(in_visit).alias("to_page"), F.lit(1).alias("n"))
    in_slot = Window.partitionBy("hostname", "slot").orderBy("at", "page")
    within = requests.select("hostname", "slot", F.col("page").alias("from_page"), F.lead("page").over(in_slot).alias("to_page"))
    within = within.where(F.col("to_page").isNotNull()).groupBy("hostname", "slot", "from_page", "to_page").agg(F.count(F.lit(1)).alias("n"))
    within = within.join(visits.select("hostname", "slot", "visit"), ["hostname", "slot"]).drop("slot")
    by_visit = across.where(F.col("to_page").isNotNull()).unionByName(within).groupBy("hostname", "visit", "from_page", "to_page").agg(F.sum("n").alias("n"))
    moves = by_visit.groupBy("from_page", "to_page").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("visits"))
    all_moves = F.sum("moves").over(Window.partitionBy("from_page"))
    return moves.withColumn("share", F.col("moves") / all_moves)


SITE_NAVIGATION_SQL = f"""
WITH p AS ({ACCESS_LOG_PARSE_SQL.replace("AS bytes", "AS bytes, line")}),
t AS (SELECT hostname, regexp_extract(line, '"[A-Z]+ (\\S+) HTTP/', 1) AS page,
             try_strptime(regexp_extract(line, '\\[([^\\]]+)\\] "', 1), '%d/%b/%Y:%H:%M:%S %z') AS moment FROM p),
m AS (SELECT *, lead(page) OVER w AS to_page, lead(moment) OVER w - moment > INTERVAL 30 MINUTE AS ends,
             moment - lag(moment) OVER w > INTERVAL 30 MINUTE AS begins
      FROM t WHERE moment IS NOT NULL WINDOW w AS (PARTITION BY hostname ORDER BY moment, page)),
v AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY hostname ORDER BY moment, page) AS visit FROM m)
SELECT page AS from_page, to_page, count(*)::BIGINT AS moves, count(DISTINCT (hostname, visit))::BIGINT AS visits,
       count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM v WHERE NOT ends GROUP BY page, to_page
"""


def site_navigation_query(spark: SparkSession, folder: str) -> DataFrame:
    return site_navigation(read_table(spark, folder, "access_log"))


def log_volume_correlation(totals: DataFrame) -> DataFrame:
    """Pearson r and r squared between hosts' request counts and byte totals."""
    n, r = pearson(F.col("requests").cast("double"), F.col("bytes").cast("double"))
    return totals.agg(
        F.count(F.lit(1)).alias("n_hosts"), r
    ).select("n_hosts", "r", (F.col("r") * F.col("r")).alias("r_squared"))


LOG_VOLUME_CORRELATION_SQL = f"""
SELECT count(*)::BIGINT AS n_hosts,
       CASE WHEN count(*) >= 2 AND var_pop(requests) > 0 AND var_pop(bytes) > 0 THEN corr(requests, bytes) END AS r,
       CASE WHEN count(*) >= 2 AND var_pop(requests) > 0 AND var_pop(bytes) > 0 THEN corr(requests, bytes) ^ 2 END AS r_squared
FROM ({HOST_TOTALS_SQL})
"""


def log_volume_correlation_query(spark: SparkSession, folder: str) -> DataFrame:
    return log_volume_correlation(host_totals(parse_access_log(read_table(spark, folder, "access_log"))))
