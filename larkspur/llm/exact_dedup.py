"""Exact duplicates by sorting content.

Sampled splitters deal the rows over tasks by content, Spark's external sort
brings equal texts next to each other, and each text is compared in full with
its neighbour. A group of copies may be spread over several tasks: ties are
split by length and identifier, and the pieces that touch a task's first or
last row are put together afterwards from one small row each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.tables import read_documents, saved
from larkspur.llm.texts import utf8

WHITE_SPACE = " \t\n\x0b\f\r"
#: Splitters hold this many characters of a text, so that choosing them stays cheap.
PREFIX_CHARS = 32


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal texts in sorted rows: each row with its run's first identifier and size."""
    part, held, first = TaskContext.get().partitionId(), None, True

    def rows(run: tuple[bytes, list], edge: bool) -> tuple:
        text, ids = run
        n = len(ids)
        digest = hashlib.sha256(text).hexdigest()
        return ids, [ids[0]] * n, [n] * n, [True] + [False] * (n - 1), [digest] * n, [edge] * n, [part] * n

    names = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "edge", "part"]
    for batch in batches:
        data, offsets = utf8(batch.column("content"))
        view, ends, done = memoryview(data), offsets.tolist(), []
        for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
            text = view[ends[i] : ends[i + 1]]
            if held and len(held[0]) == len(text) and held[0] == text:
                held[1].append(doc_id)
                continue
            if held:
                done.append(rows(held, first))
                first = False
            held = (text, [doc_id])
        held = held and (bytes(held[0]), held[1])
        id_type = batch.schema.field("doc_id").type
        if done:
            yield _batch(names, done, id_type)
    if held:
        yield _batch(names, [rows(held, True)], id_type)


def _batch(names: list[str], runs: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, id_type, pa.int64(), pa.bool_(), pa.string(), pa.bool_(), pa.int32()]
    columns = [[x for run in column for x in run] for column in zip(*runs, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def exact_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with the copy that stays for it.

    Texts are equal when they are identical without white space (space, tab,
    line feed, vertical tab, form feed, carriage return). Of equal texts, the
    one with the most code points as written stays, then the one with the
    smallest identifier. A null text counts as empty, and all empty texts are
    equal; rows that share an identifier count as separate rows, one of which
    stays. Other columns are ignored.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text
    without white space).
    """
    source = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    content = F.translate("text", WHITE_SPACE, "")
    keyed = source.select("doc_id", content.alias("content"), F.length("text").alias("points")).select(
        "*", F.substring("content", 1, PREFIX_CHARS).alias("prefix"), F.xxhash64("content").alias("mark")
    )
    ties = [F.desc("points"), F.asc("doc_id")]
    # The content itself sorts after its mark, so equal texts are adjacent whatever the marks.
    ordered = keyed.repartitionByRange("prefix", "mark", *ties).sortWithinPartitions("prefix", "mark", "content", *ties)
    id_type = source.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, keep_id {id_type}, group_size long, kept boolean, text_sha256 string, edge boolean, part int"
    )
    runs = saved(ordered.select("doc_id", "content").mapInArrow(_compare_neighbours, schema), "exact-duplicates")
    # Only a task's first and last run can go on in another task: two rows a task at most.
    pieces = (
        runs.filter("edge")
        .groupBy("text_sha256")
        .agg(
            F.min_by("keep_id", "part").alias("first_id"), F.min("part").alias("first_part"), F.count("*").alias("size")
        )
    )
    whole = runs.join(F.broadcast(pieces), "text_sha256", "left")
    joined = F.col("first_part").isNotNull()
    return whole.select(
        "doc_id",
        F.when(joined, F.col("first_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", "group_size").alias("group_size"),
        (F.col("kept") & (~joined | (F.col("part") == F.col("first_part")))).alias("kept"),
        "text_sha256",
    )


def exact_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_documents(spark, sf_dir))
