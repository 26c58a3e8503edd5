"""Language identification by prediction by partial matching.

For every language, a tree of byte contexts of up to three bytes holds how
often each byte followed. A byte unseen after a context is coded by an escape
and then by the next shorter context. The language whose frozen tree codes a
text in the fewest bits is the prediction.

Bytes are folded into few classes (letters in either case, one class for all
that is not a letter, classes for the bytes of non-ASCII letters), which keeps
every tree small enough to lay out as a flat table: a text is scored with one
look-up per byte and language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.tables import read_documents, remainder
from larkspur.llm.texts import Texts, chunks, utf8

UNDETERMINED = "und"
ORDER = 3
CLASSES = 44  # 0: no letter, 1-26: a-z, 27-42: continuation bytes by their low bits, 43: lead bytes
_CLASS = np.zeros(256, np.int32)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[0x80:0xC0] = 27 + np.arange(64) % 16
_CLASS[0xC0:] = 43


def contexts(texts: Texts) -> np.ndarray:
    """For each byte, its class and those of the three bytes before it in the text, as one number."""
    data = texts.data
    # Upper-case accented letters of Latin-1 lie 32 below the lower-case ones.
    capital = np.zeros(len(data), bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] < 0x9F)
    folded = _CLASS[np.where(capital, data + 32, data)]
    code, before = folded.copy(), folded
    starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    for k in range(1, ORDER + 1):
        before = np.concatenate(([0], before[:-1])).astype(np.int32) if len(data) else before
        before[starts] = 0
        code += before * CLASSES**k
    return code


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each class after each context, from how often each (context, class) occurred.

    Escapes follow method C: a context seen n times with d different
    followers gives d / (n + d) to the shorter context.
    """
    counts = counts.reshape((CLASSES,) * (ORDER + 1)).astype(np.float32)
    chance = np.full(CLASSES, 1 / CLASSES, np.float32)
    for order in range(ORDER + 1):
        seen = counts.sum(axis=tuple(range(ORDER - order)))
        total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        base = np.maximum(total + kinds, 1)
        escape = np.where(total > 0, kinds / base, 1)
        chance = np.where(seen > 0, seen / base, escape * chance).astype(np.float32)
    return -np.log2(chance).ravel()


def learn_languages(documents: DataFrame, lang: str = "lang", text: str = "text", most_per_language: int = 2000):
    """Code-length tables by language, from about ``most_per_language`` labelled documents each.

    Returns {language: bits by context}. Rows without a language or text are
    left out; so a table without labelled texts gives no language.
    """
    labelled = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.lit(0)
    for name, size in sizes.items():
        share = F.when(F.col("lang") == name, int(min(1, most_per_language / size) * 1_000_000)).otherwise(share)
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = batch.column("lang").dictionary_encode()
            names, index = owner.dictionary, owner.indices.to_numpy()
            for rows, texts in chunks(utf8(batch.column("text"))):
                group = np.repeat(index[rows].astype(np.int64), np.diff(texts.offsets))
                code, n = np.unique(group * CLASSES ** (ORDER + 1) + contexts(texts), return_counts=True)
                group, code = np.divmod(code, CLASSES ** (ORDER + 1))
                yield pa.RecordBatch.from_arrays([names.take(pa.array(group)), pa.array(code), pa.array(n)], ["lang", "code", "n"])

    counted = sample.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    codes, n, names = found["code"].to_numpy(), found["n"].to_numpy(), np.array(found["lang"].to_pylist(), object)
    tables = {}
    for name in sorted(sizes):
        mine = names == name
        tables[name] = code_lengths(np.bincount(codes[mine], n[mine], CLASSES ** (ORDER + 1))).astype(np.float16)
    return tables


def _has_letter(texts: Texts) -> np.ndarray:
    """Whether each text has a letter of any script."""
    letter = texts.per_text((_CLASS[texts.data] > 0) & (_CLASS[texts.data] < 27)) > 0
    for i in np.flatnonzero(~letter & (np.diff(texts.offsets) > 0)):
        text = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes()
        letter[i] = any(map(str.isalpha, text.decode(errors="replace")))
    return letter


def predict_language(documents: DataFrame, tables: dict, doc_id: str | Column = "doc_id", text: str = "text") -> DataFrame:
    """The language of every document by the shortest code.

    Returns doc_id, lang_pred and score, the chance of that language among the
    learned ones given the code lengths. Null texts, texts without a letter
    and all texts when no language was learned get ``und`` and a score of 0.
    Of equal code lengths the first language by name wins.
    """
    names = sorted(tables)
    bits = [tables[name] for name in names]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(utf8(batch.column("text"))):
                best = np.full(len(texts.offsets) - 1, UNDETERMINED, object)
                score = np.zeros(len(best))
                full = np.flatnonzero(np.diff(texts.offsets) > 0)
                if len(full) and names:
                    code, starts = contexts(texts), texts.offsets[:-1][full]
                    length = np.stack([np.add.reduceat(b[code], starts, dtype=np.float64) for b in bits])
                    sure = _has_letter(texts)[full]
                    best[full[sure]] = np.array(names, object)[length.argmin(0)[sure]]
                    chance = 1 / np.exp2(np.maximum(length.min(0) - length, -1000)).sum(0)
                    score[full[sure]] = chance[sure]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows.start : rows.stop], pa.array(best, pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"],
                )

    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")


def language_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that takes no part in learning.
    """
    documents = read_documents(spark, sf_dir)
    held_out = remainder("doc_id", 4) == 2
    tables = learn_languages(documents.filter(~held_out))
    return predict_language(documents, tables).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
