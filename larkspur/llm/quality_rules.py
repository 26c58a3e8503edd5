"""Quality rules as a short-circuit cascade.

A document is kept when it passes every rule, so the order of the rules
changes only what the work costs. Each rule's cost and the share of documents
it rejects are estimated on a sample, and the rules run by rejections per
cost: a document that one rule rejects is not looked at by the rest. What the
report counts anyway is handed to the rules, not counted again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.tables import read_documents
from larkspur.llm.texts import POINT, SPACE, Spans, Texts, chunks, keys, lines, repeats, utf8, windows, words

SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), range(65, 91))
LOWER = np.isin(np.arange(256), range(97, 123))
SHOUT = np.isin(np.arange(256), list(b"!?"))
REPEAT_WORDS = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30


class Measured(NamedTuple):
    """Texts with their words and word counts."""

    texts: Texts
    words: Spans
    n_words: np.ndarray


class Counted(NamedTuple):
    """Texts with all that was counted in them, as the rules read them."""

    texts: Texts
    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray

    def take(self, chosen: np.ndarray) -> Counted:
        """Only the chosen texts."""
        if chosen.all():
            return self
        size = np.diff(self.texts.offsets)
        texts = Texts(self.texts.data[np.repeat(chosen, size)], np.concatenate(([0], np.cumsum(size[chosen]))))
        return Counted(texts, *[counts[chosen] for counts in self[1:]])


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Counted], np.ndarray]


def measured(texts: Texts) -> Measured:
    found = words(texts)
    return Measured(texts, found, np.diff(found.bounds))


def word_chars(m: Measured) -> np.ndarray:
    """Code points inside words."""
    return m.texts.per_text(POINT[m.texts.data] & ~SPACE[m.texts.data])


def repeated_lines(m: Measured) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    found = lines(m.texts)
    full = np.searchsorted(m.words.start, found.end) > np.searchsorted(m.words.start, found.start)
    owner = found.text_of()[full]
    _, later = repeats(owner, keys(m.texts, found)[full])
    return np.bincount(owner[later], minlength=len(m.n_words))


def repeated_words(m: Measured) -> np.ndarray:
    """Words inside 8-word windows that occur twice or more in the same text."""
    owner = m.words.text_of()
    key, first = windows(keys(m.texts, m.words), m.words.bounds, REPEAT_WORDS)
    shared, _ = repeats(owner[first], key)
    step = np.zeros(len(owner) + 1, np.int64)
    step[first[shared]] += 1
    step[first[shared] + REPEAT_WORDS] -= 1
    covered = np.cumsum(step)[:-1] > 0
    return np.bincount(owner[covered], minlength=len(m.n_words))


def counted(texts: Texts) -> Counted:
    m = measured(texts)
    return Counted(texts, m.n_words, word_chars(m), texts.per_text(SYMBOL[texts.data]), repeated_lines(m), repeated_words(m))


def _of_chars(count: np.ndarray, c: Counted) -> np.ndarray:
    return count / np.maximum(c.word_chars, 1)


#: Each rejects writing that is not running prose, well clear of ordinary documents.
RULES = (
    Rule("symbols", lambda c: _of_chars(c.n_symbols, c) > 0.1),
    Rule("shouting", lambda c: c.texts.per_text(UPPER[c.texts.data]) > 2 * c.texts.per_text(LOWER[c.texts.data])),
    Rule("exclamations", lambda c: _of_chars(c.texts.per_text(SHOUT[c.texts.data]), c) > 0.1),
    Rule("word_length", lambda c: np.abs(c.word_chars / np.maximum(c.n_words, 1) - 11) > 9),
    Rule("repeated_lines", lambda c: 2 * c.n_dup_lines > np.diff(lines(c.texts).bounds)),
)


class Cascade:
    """Runs the rules by rejections per cost, which it learns from its first texts.

    Every rule sees the first ``sample_rows`` texts or more, and is timed. From
    then on a rule sees only what the ones before it let pass.
    """

    def __init__(self, rules: Sequence[Rule], sample_rows: int) -> None:
        self.rules, self.wanted = list(rules), sample_rows
        self.rejected, self.seconds = dict.fromkeys(self.rules, 0), dict.fromkeys(self.rules, 1e-6)

    def passes(self, c: Counted) -> np.ndarray:
        """Which texts pass every rule."""
        if not len(c.n_words):
            return np.ones(0, bool)
        return self._sample(c) if self.wanted > 0 else self._run(c)

    def _sample(self, c: Counted) -> np.ndarray:
        passed = np.ones(len(c.n_words), bool)
        for rule in self.rules:
            began = time.process_time()
            rejected = rule.rejects(c)
            self.seconds[rule] += time.process_time() - began
            self.rejected[rule] += int(rejected.sum())
            passed &= ~rejected
        self.wanted -= len(passed)
        self.rules.sort(key=lambda rule: -self.rejected[rule] / self.seconds[rule])
        return passed

    def _run(self, c: Counted) -> np.ndarray:
        alive = np.ones(len(c.n_words), bool)
        for rule in self.rules:
            if not len(c.n_words):
                break
            passed = ~rule.rejects(c)
            alive[alive] = passed
            c = c.take(passed)
        return alive


def quality_verdicts(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES, sample_rows: int = 500
) -> DataFrame:
    """Every document with its measures and whether it is kept.

    Documents under 20 words, or with over 30% of their words in repeated
    8-word windows, fail before the cascade (``base_failed``). A null text has
    no words. Rows are judged one by one: repeated rows get equal verdicts,
    and other columns are ignored. Each task orders the rules by its first
    ``sample_rows`` texts, which changes the cost and never a verdict.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines, n_repeat_words, base_failed and kept.
    """
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules, sample_rows)
        for batch in batches:
            for rows, texts in chunks(utf8(batch.column("text"))):
                c = counted(texts)
                failed = (c.n_words < FEWEST_WORDS) | (100 * c.n_repeat_words > MOST_REPEATED_PERCENT * c.n_words)
                kept = ~failed
                kept[kept] = cascade.passes(c.take(kept))
                ids = batch.column("doc_id")[rows.start : rows.stop]
                columns = [pa.array(counts.astype(np.int64)) for counts in c[1:]]
                yield pa.RecordBatch.from_arrays(
                    [ids, *columns, pa.array(failed), pa.array(kept)], ["doc_id", *names, "base_failed", "kept"]
                )

    id_type = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{n} long" for n in names) + ", base_failed boolean, kept boolean"
    return source.mapInArrow(judge, schema)


def quality_verdicts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdicts on all documents."""
    return quality_verdicts(read_documents(spark, sf_dir))
