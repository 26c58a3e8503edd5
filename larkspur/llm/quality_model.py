"""A text-quality classifier: a factorisation machine.

Inputs are hashed words, statistics of the text's structure, and metadata.
Besides one weight per input, the model has a short vector per input; the
product of two vectors weighs the pair. The sum over all pairs takes linear
time, as half of the squared sum less the sum of squares, factor by factor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm import quality_rules as rules
from larkspur.llm.tables import read_documents, remainder
from larkspur.llm.texts import Texts, chunks, keys, utf8

WORD_SLOTS = 1 << 13
BINS = 16
METADATA_SLOTS = 1 << 10
DIGIT = np.isin(np.arange(256), range(48, 58))


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def structure(texts: Texts) -> np.ndarray:
    """Statistics of each text's structure, each put into one of 16 bins; one column per statistic."""
    m = rules.measured(texts)
    chars, n = np.maximum(rules.word_chars(m), 1), np.maximum(m.n_words, 1)
    share = lambda marks: texts.per_text(marks[texts.data]) / chars
    shares = [share(rules.SYMBOL), share(rules.SHOUT), share(rules.UPPER), share(DIGIT)]
    shares += [rules.repeated_lines(m) / np.diff(rules.lines(texts).bounds), rules.repeated_words(m) / n]
    # Small shares matter most, so the bins are even in the square root.
    columns = [np.sqrt(np.minimum(s, 1)) * (BINS - 1) for s in shares]
    columns += [np.log2(m.n_words + 1), chars / n]
    return np.minimum(np.stack(columns, 1), BINS - 1).astype(np.int64)


def inputs(texts: Texts, metadata: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The model's inputs as (text, slot, value): word counts of unit length, and 1 for each bin."""
    found = rules.words(texts)
    pair = found.text_of() * WORD_SLOTS + (keys(texts, found, fold=True) % np.uint64(WORD_SLOTS)).astype(np.int64)
    pair, count = np.unique(pair, return_counts=True)
    row, slot = np.divmod(pair, WORD_SLOTS)
    n = len(texts.offsets) - 1
    value = count / np.sqrt(np.bincount(row, count.astype(float) ** 2, minlength=n))[row]
    bins = structure(texts)
    fields = [WORD_SLOTS + k * BINS + bins[:, k] for k in range(bins.shape[1])]
    first = WORD_SLOTS + bins.shape[1] * BINS
    fields += [first + (m % np.uint64(METADATA_SLOTS)).astype(np.int64) for m in metadata]
    rows = np.tile(np.arange(n), len(fields))
    return np.concatenate((row, rows)), np.concatenate((slot, *fields)), np.concatenate((value, np.ones(len(rows))))


def margins(model: Model, row: np.ndarray, slot: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, list]:
    """The model's sum for each text, and the per-factor sums that its gradient needs."""
    total = model.bias + np.bincount(row, model.weights[slot] * value, minlength=n)
    sums = []
    for factor in model.factors:
        part = factor[slot] * value
        sums.append(np.bincount(row, part, minlength=n))
        total += (sums[-1] ** 2 - np.bincount(row, part**2, minlength=n)) / 2
    return total, sums


def fit(texts: Texts, metadata: Sequence[np.ndarray], labels: np.ndarray, factors: int = 4, rounds: int = 6) -> Model:
    """Logistic fit by adaptive gradient steps over batches of 100 texts, in the given order."""
    slots = WORD_SLOTS + 8 * BINS + METADATA_SLOTS
    rng = np.random.default_rng(7)
    mean = np.clip(labels.mean(), 0.01, 0.99)
    model = Model(float(np.log(mean / (1 - mean))), np.zeros(slots), rng.normal(0, 0.02, (factors, slots)))
    squares = np.full((factors + 1, slots), 1e-3)
    row, slot, value = inputs(texts, metadata)
    order = np.argsort(row, kind="stable")
    row, slot, value = row[order], slot[order], value[order]
    edges = np.searchsorted(row, np.arange(0, len(labels) + 100, 100))
    for _ in range(rounds):
        for k, (s, e) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            wanted = labels[k * 100 : k * 100 + 100]
            r, c, x = row[s:e] - k * 100, slot[s:e], value[s:e]
            total, sums = margins(model, r, c, x, len(wanted))
            slope = ((1 / (1 + np.exp(-total)) - wanted) / len(wanted))[r] * x
            steps = [slope] + [slope * (t[r] - f[c] * x) for f, t in zip(model.factors, sums, strict=True)]
            for own, square, step in zip((model.weights, *model.factors), squares, steps, strict=True):
                gradient = np.bincount(c, step, minlength=slots) + 1e-5 * own
                square += gradient**2
                own -= 0.1 * gradient / np.sqrt(square)
    return model


def learn_quality(
    documents: DataFrame, labels: DataFrame, metadata: Sequence[Column] = (), most_documents: int = 4000
) -> Model | None:
    """A model of ``labels.quality`` from about ``most_documents`` labelled documents, or None without any.

    Labels that are null or without a document are left out.
    """
    known = labels.select("doc_id", "quality").dropna()
    share = int(1_000_000 * min(1.0, most_documents / max(known.count(), 1)))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    # At most about most_documents rows of two numbers.
    found = _with_metadata(documents, metadata).join(F.broadcast(chosen), "doc_id").toArrow()
    if not len(found):
        return None
    found = found.take(pa.array(np.argsort(found["order"].to_numpy(), kind="stable"))).combine_chunks()
    fields = [found[f"m{k}"].to_numpy().view(np.uint64) for k in range(len(metadata))]
    return fit(utf8(found["text"].combine_chunks()), fields, found["quality"].to_numpy().astype(float))


def _with_metadata(documents: DataFrame, metadata: Sequence[Column]) -> DataFrame:
    fields = [F.xxhash64(F.lit(k), F.coalesce(m.cast("string"), F.lit(""))).alias(f"m{k}") for k, m in enumerate(metadata)]
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id").alias("order"), *fields)


def score_quality(documents: DataFrame, model: Model | None, metadata: Sequence[Column] = ()) -> DataFrame:
    """The chance, by the model, that each document's quality label is 1.

    Null texts count as empty and are scored by their structure and metadata;
    without a model every score is 0.5. Returns doc_id and score.
    """

    names = [f"m{k}" for k in range(len(metadata))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [batch.column(name).to_numpy().view(np.uint64) for name in names]
            for rows, texts in chunks(utf8(batch.column("text"))):
                n = rows.stop - rows.start
                total = margins(model, *inputs(texts, [f[rows] for f in fields]), n)[0] if model else np.zeros(n)
                chance = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows.start : rows.stop], pa.array(chance)], ["doc_id", "score"])

    source = _with_metadata(documents, metadata).drop("order")
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(score, f"doc_id {id_type}, score double")


def quality_query(spark: SparkSession, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality scores of all documents, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth that takes no part in learning. The declared
    length, by powers of two, is the only metadata.
    """
    documents = read_documents(spark, sf_dir)
    held_out = remainder("doc_id", 5) == 0
    metadata = [F.length(F.bin("n_chars"))]
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out)
    scores = score_quality(documents, learn_quality(documents, labels, metadata), metadata)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
