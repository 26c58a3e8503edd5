"""Column expressions shared by the jobs.

Everything here builds native Catalyst expressions, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
SECONDS_PER_YEAR = 365.25 * 86_400.0

# Tokens of comment text are separated by runs of ASCII whitespace or ASCII
# punctuation; in Java regular expressions both classes are ASCII-only.
TOKEN_SEPARATORS = r"[\s\p{Punct}]+"

# A rating such as 13/10 or 13.5/10: digits, an optional decimal part, '/10'.
RATING_PATTERN = r"(\d+(\.\d+)?)/10"

# What a web server writes about a request, in this order and with single spaces between.
LOG_FIELDS = ("host", "identity", "user", "time", "zone", "method", "path", "protocol", "status", "bytes")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(a))


def epoch_micros(ts) -> Column:
    return F.unix_micros(col(ts).cast("timestamp"))


def round_time(ts, width_seconds: float) -> Column:
    """Nearest multiple of ``width_seconds`` since the epoch; exact halves go to the even multiple."""
    width_us = int(round(width_seconds * 1_000_000))
    units = F.bround(epoch_micros(ts).cast("double") / F.lit(float(width_us)), 0).cast("long")
    return F.timestamp_micros(units * F.lit(width_us))


def seconds_between(start, end) -> Column:
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / 1e6


def epoch_seconds_text_to_ts(text) -> Column:
    """Epoch seconds written as integer text to a timestamp; anything else gives null."""
    return F.timestamp_seconds(col(text).try_cast("long"))


def file_hour(path) -> Column:
    """'pagecounts-20160801-120000' (or a path ending in it) gives '20160801-12'."""
    return F.nullif(F.regexp_extract(col(path), r"pagecounts-(\d{8}-\d{2})\d{4}", 1), F.lit(""))


def month_label_from_yyyymmdd(date_text) -> Column:
    """'20130415' gives '2013-04'."""
    c = col(date_text)
    return F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2))


def first_rating(text) -> Column:
    """The leftmost 'N/10' or 'N.M/10' number in the text as a double, null when absent."""
    raw = F.regexp_extract(col(text), RATING_PATTERN, 1)
    return F.nullif(raw, F.lit("")).try_cast("double")


def rating_band(rating) -> tuple[Column, Column]:
    """Right-closed bands of a rating: label and order."""
    r = col(rating)
    label = (
        F.when(r <= 10, "10 or lower")
        .when(r <= 11, "11")
        .when(r <= 12, "12")
        .when(r <= 13, "13")
        .when(r > 13, "Above 13")
    )
    order = F.when(r <= 10, 0).when(r <= 11, 1).when(r <= 12, 2).when(r <= 13, 3).when(r > 13, 4)
    return label, order


RATING_BANDS = [("10 or lower", 0), ("11", 1), ("12", 2), ("13", 3), ("Above 13", 4)]


def is_weekday(date) -> Column:
    """Monday to Friday."""
    return F.weekday(col(date)) < 5


def nan_to_null(c) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def log_request(line) -> Column:
    """The fields of an access-log line that are worth keeping (host, time, zone, page and bytes), or null.

    Every field of the line must be there and have its own form: no identity
    and no user (both ``-``), the time and its offset in brackets, the request
    in quotes, and whole numbers for status and bytes.
    """

    def read(parts: Column) -> Column:
        field = {name: F.get(parts, F.lit(i)) for i, name in enumerate(LOG_FIELDS)}
        has = lambda name, form: field[name].rlike(rf"^{form}\z")
        well_formed = F.size(parts) == len(LOG_FIELDS)
        for name in ("host", "time", "path"):
            well_formed &= (field[name] != "") & ~field[name].rlike(r"\s")
        well_formed &= (field["identity"] == "-") & (field["user"] == "-")
        well_formed &= field["time"].startswith("[") & (F.length(field["time"]) > 1) & has("zone", r"[-+]\d+\]")
        well_formed &= has("method", '"[A-Z]+') & has("protocol", r'HTTP/\d\.\d"')
        well_formed &= has("status", r"\d+") & has("bytes", r"\d+")
        kept = {"host": field["host"], "time": F.ltrim(field["time"], F.lit("[")), "zone": F.rtrim(field["zone"], F.lit("]"))}
        kept |= {"page": field["path"], "bytes": field["bytes"]}
        return F.when(well_formed, F.struct(*[value.alias(name) for name, value in kept.items()]))

    # The line is split once, however often its parts are looked at.
    return F.get(F.transform(F.array(F.split(col(line), " ")), read), F.lit(0))
