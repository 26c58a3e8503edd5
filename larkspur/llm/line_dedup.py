"""Repeated passages of whole lines, found by a suffix array over line numbers.

Lines get numbers by content, and suffixes of every document's line sequence
are ranked by distributed prefix doubling: ranks of the first 2**k lines,
paired with those 2**k lines further on, give ranks of the first 2**(k + 1).
Suffixes with a common prefix of n lines form an interval of the array; two
overlapping ranks name it. Of each interval whose prefix is long enough, the
first suffix in the corpus keeps its lines and the others lose theirs, but for
lines that they share with the first one in a text that repeats itself.

Only suffixes that still share their prefix take part in the next doubling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.tables import discard, read_documents, saved
from larkspur.llm.texts import chunks, keys, lines, utf8, words
from larkspur.operators.ranking import ordered_positions

LEAST_WORDS = 50


def _positions(least_words: int):
    """Lines with a word, numbered within each text, with the shortest long-enough runs from and up to each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(utf8(batch.column("text"))):
                found, word = lines(texts), words(texts)
                n = np.searchsorted(word.start, found.end) - np.searchsorted(word.start, found.start)
                full, owner = np.flatnonzero(n > 0), found.text_of()
                bounds = np.searchsorted(owner[full], np.arange(len(found.bounds)))
                total = np.concatenate(([0], np.cumsum(n[full])))
                at, owner = np.arange(len(full)), owner[full]
                end = np.searchsorted(total, total[:-1] + least_words)
                start = np.searchsorted(total, total[1:] - least_words, "right") - 1
                columns = [
                    batch.column("doc")[rows.start : rows.stop].take(pa.array(owner)),
                    batch.column("doc_id")[rows.start : rows.stop].take(pa.array(owner)),
                    pa.array(full - found.bounds[owner]),
                    pa.array(at - bounds[owner]),
                    pa.array(keys(texts, found)[full].view(np.int64)),
                    pa.array(np.where(end <= bounds[owner + 1], end - at, 0)),
                    pa.array(np.where(start >= bounds[owner], at - start + 1, 0)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "doc_id", "line", "at", "rank", "onward", "back"])

    return read


def _ranked(suffixes: DataFrame, key: list[str]) -> DataFrame:
    """Suffixes that share their key with another one, ranked by it."""
    shared = suffixes.groupBy(*key).count().filter("count > 1").drop("count")
    ranks = ordered_positions(shared, [F.col(k) for k in key], name="new_rank")
    return suffixes.join(ranks, key).drop(*key).withColumnRenamed("new_rank", "rank")


def repeated_lines(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Lines of each document that lie in a repeated passage, other than the passage's first copy.

    ``documents`` has doc (a key of the row), doc_id and text. Returns doc and
    the sorted line numbers, from 0, as ``repeated``.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc long, doc_id {id_type}, line long, at long, rank long, onward long, back long"
    # Rows that repeat both identifier and text count as one document.
    every = documents.select("doc", "doc_id", "text").mapInArrow(_positions(least_words), schema)
    shared = every.groupBy("rank").count().filter("count > 1").select("rank")
    suffixes = saved(every.join(shared, "rank").distinct(), "repeated-lines")
    place = suffixes.select("doc", "at", "line")
    passages = (
        suffixes.filter("onward > 0")
        .select("doc", "doc_id", "at", F.col("onward").alias("n"))
        .union(suffixes.filter("back > 0").select("doc", "doc_id", F.col("at") - F.col("back") + 1, "back"))
        .distinct()
    )
    passages = saved(passages, "passages")
    longest = passages.agg(F.max("n")).first()[0] or 0
    ranks, width, copies = saved(_ranked(suffixes.select("doc", "at", "rank"), ["rank"]), "ranks"), 1, []
    while width <= longest:
        # A prefix of width to 2 * width lines is named by the ranks at its start and at its end.
        tail = ranks.select("doc", (F.col("at") + width).alias("end"), F.col("rank").alias("tail"))
        named = passages.filter((F.col("n") >= width) & (F.col("n") < 2 * width)).withColumn("end", F.col("at") + F.col("n"))
        named = named.join(ranks, ["doc", "at"]).join(tail, ["doc", "end"])
        first = named.groupBy("n", "rank", "tail").agg(F.min(F.struct("doc_id", "doc", "at")).alias("first"))
        kept = F.when(F.col("first.doc") == F.col("doc"), F.col("first.at") + F.col("n")).otherwise(0)
        later = named.join(first, ["n", "rank", "tail"]).filter(F.struct("doc_id", "doc", "at") != F.col("first"))
        later = later.select("doc", F.greatest("at", kept).alias("from"), (F.col("at") + F.col("n") - 1).alias("to")).distinct()
        copies.append(saved(later.filter(F.col("from") <= F.col("to")), "copies"))
        width *= 2
        if width <= longest:
            half = ranks.select("doc", (F.col("at") - width // 2).alias("at"), F.col("rank").alias("next"))
            longer = saved(_ranked(ranks.join(half, ["doc", "at"]), ["rank", "next"]), "ranks")
            discard(ranks)
            ranks = longer
    if not copies:
        return place.select("doc", F.array("line").alias("repeated")).limit(0)
    found = copies[0]
    for more in copies[1:]:
        found = found.union(more)
    covered = found.select("doc", F.explode(F.sequence("from", "to")).alias("at")).distinct()
    return covered.join(place, ["doc", "at"]).groupBy("doc").agg(F.sort_array(F.collect_set("line")).alias("repeated"))


def without_repeated_lines(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every document without the passages that an earlier one has.

    A passage is a run of lines with 50 words or more in all that occurs twice
    or more, in one document or several. Its first copy stays, by doc_id and
    place; later copies are deleted, but for lines that the first copy has too. Lines without a word are skipped when
    passages are compared and are never deleted. Null texts stay null. Rows
    that repeat both identifier and text count as one document.

    Returns the documents' columns with the new text, and n_removed, the number
    of deleted lines.
    """
    key = F.xxhash64("doc_id", "text")
    repeated = repeated_lines(documents.select(key.alias("doc"), "doc_id", "text"), least_words)
    # The caller's columns stay in one struct, so that none can clash with those added here.
    rows = documents.select(F.struct(*documents.columns).alias("row"), key.alias("doc"))
    joined = rows.join(repeated, "doc", "left").withColumn("text", F.col("row.text"))
    kept = F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.when(~F.array_contains("repeated", i.cast("long")), line)),
        lambda line: line.isNotNull(),
    )
    text = F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c != "n_removed"]
    return joined.select(*columns, F.coalesce(F.size("repeated"), F.lit(0)).alias("n_removed"))


def line_dedup_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without later copies of repeated passages: doc_id, n_removed and text."""
    return without_repeated_lines(read_documents(spark, sf_dir)).select("doc_id", "n_removed", "text")
