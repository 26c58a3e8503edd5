"""Page titles in their one spelling, against Python's own decoding."""

import random
from urllib.parse import unquote_to_bytes

from pyspark.sql import functions as F

from larkspur.plans.pages import one_spelling, page_daily_views


def expected(title):
    try:
        title = unquote_to_bytes(title).decode("utf-8")
    except UnicodeDecodeError:
        pass
    title = title.replace(" ", "_")
    capital = title[:1].upper()
    return capital + title[1:] if len(capital) == 1 else title


TITLES = ["", "%", "%4", "%%41", "%2522", "%22a%22", "caf%C3%A9", "caf%c3", "%C3%A9t%C3%A9", "%ED%A0%80", "ß", "%C3%9Fa", "a b+c", "a%20b", "x\ny", "日本 語", "%zz%41"]


def test_titles_come_to_one_spelling(spark):
    pieces, draw = ["%", "%4", "1", "a", "é", "%C3", "%A9", "%e6%97%a5", "%20", " ", "+", "Z"], random.Random(4)
    titles = TITLES + ["".join(draw.choices(pieces, k=draw.randint(1, 8))) for _ in range(500)]
    frame = spark.createDataFrame([(t,) for t in titles], "title string")
    found = frame.select("title", one_spelling(F.col("title")).alias("one")).collect()
    assert [(row.title, row.one) for row in found] == [(t, expected(t)) for t in titles]


def test_hours_and_spellings_add_up(spark):
    rows = [("01-000000", "a b", 1), ("01-230000", "A_b", 2), ("01-230000", "a%20b", 4), ("01-010000", "a b", 8), ("02-000000", "a b", 16), ("02-000000", "A b", None)]
    frame = spark.createDataFrame([("pagecounts-201608" + hour, "en", title, views) for hour, title, views in rows], "hour_file string, language string, title string, views long")
    found = page_daily_views(frame).collect()
    assert sorted((str(r.date), r.title, r.views, r.spellings) for r in found) == [("2016-08-01", "A_b", 15, 3), ("2016-08-02", "A_b", 16, 1)]
