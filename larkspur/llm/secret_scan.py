"""Secrets in text: fixed patterns, and strings that look random.

Three patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Beyond them, a character Markov model of random strings
is compared with one of ordinary identifiers: a token is reported when its
log-likelihood ratio favours the random model clearly.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.tables import read_documents

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LEAST = {"assign": 12, "access": 18, "hex": 16}
KINDS = ("assign", "access", "hex", "random")
#: Where an access key, a long hexadecimal string or a random token can lie; found first, as most texts have none.
LONG_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
#: Natural-log likelihood ratio a token needs to count as random.
LEAST_RATIO = 15.0
SYMBOLS = 96  # printable ASCII, and one for all else


def _codes(token: str) -> np.ndarray:
    data = np.frombuffer(token.encode("ascii", "replace"), np.uint8).astype(np.int64) - 32
    return np.where((data < 0) | (data > 94), 95, data)


def learn_ratio(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each character pair, random over ordinary.

    ``samples`` has a token and a boolean ``secret``; rows with a null in
    either are left out. Pair counts are smoothed by one, so without samples
    every ratio is 0 and no token is reported.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SYMBOLS, SYMBOLS), np.int64)
        for batch in batches:
            for token, secret in zip(batch.column("token").to_pylist(), batch.column("secret").to_pylist(), strict=True):
                code = _codes(token)
                np.add.at(counts[int(secret)], (code[:-1], code[1:]), 1)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.ravel()[at])], ["pair", "n"])

    full = samples.select("token", "secret").dropna()
    found = full.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(found["pair"].to_numpy(), found["n"].to_numpy(), 2 * SYMBOLS * SYMBOLS)
    chance = counts.reshape(2, SYMBOLS, SYMBOLS) + 1.0
    chance /= chance.sum(-1, keepdims=True)
    return np.log(chance[1] / chance[0])


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Pattern matches as (start, place of the kind, end), in order."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    for run in LONG_RUN.finditer(text):
        for k, pattern in ((1, ACCESS), (2, HEX)):
            least = LEAST[KINDS[k]]
            found += [(m.start(), k, m.end()) for m in pattern.finditer(text, *run.span()) if m.end() - m.start() >= least]
    return sorted(found)


def random_spans(text: str, ratio: np.ndarray, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Tokens that the Markov models take for random, apart from those that overlap known spans (in order)."""
    found, passed, covered = [], 0, 0
    for run in LONG_RUN.finditer(text):
        start, end = run.span()
        while passed < len(known) and known[passed][0] < end:
            covered = max(covered, known[passed][2])
            passed += 1
        if covered > start:
            continue
        code = _codes(run[0])
        if ratio[code[:-1], code[1:]].sum() >= LEAST_RATIO:
            found.append((start, 3, end))
    return found


def training_tokens(documents: DataFrame, text: str = "text", most_documents: int = 5000) -> DataFrame:
    """Labelled tokens from about ``most_documents`` documents.

    Values that the patterns find are secrets; words of eight letters or more
    are ordinary identifiers, as they stand and in capitals.
    """
    word = re.compile(r"[A-Za-z_]{8,}")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("text").to_pylist():
                secrets = [re.split("[:= \"']", content[s:e])[-1] for s, _, e in base_spans(content)]
                plain = word.findall(content)
                plain += [found.upper() for found in plain]
                labels = [True] * len(secrets) + [False] * len(plain)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(secrets + plain, pa.string()), pa.array(labels, pa.bool_())], ["token", "secret"]
                )

    source = documents.select(F.col(text).alias("text")).filter(F.col("text").isNotNull())
    share = min(1.0, most_documents / max(source.count(), 1))
    sample = source.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    return sample.mapInArrow(tokens, "token string, secret boolean")


def random_tokens(spark: SparkSession, each: int = 500, seed: int = 1) -> DataFrame:
    """Labelled random strings of the alphabets that keys are written in, ``each`` of every one.

    The secrets of a corpus may all be of one kind; these stand for the others.
    """
    rng, capitals, small, digits = random.Random(seed), string.ascii_uppercase, string.ascii_lowercase, string.digits
    alphabets = (capitals + digits, small + digits, capitals + small + digits, capitals + small + digits + "+/", capitals + small + digits + "-_")
    rows = [("".join(rng.choices(signs, k=rng.randint(16, 48))), True) for signs in alphabets for _ in range(each)]
    return spark.createDataFrame(rows, "token string, secret boolean")


def find_secrets(documents: DataFrame, ratio: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The secrets of every document.

    A null text counts as empty and has none. Matches of one kind do not
    overlap; different kinds may. Offsets are code points, the end exclusive.

    Returns doc_id, the number of spans of each pattern (n_assign, n_access,
    n_hex), base_sha256 (digest of the pattern spans, written kind:start:end,
    by start and then kind, comma-joined) and spans (all spans, written so).
    """
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]

    def write(spans: list[tuple[int, int, str]]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for content in batch.column("text").to_pylist():
                base = base_spans(content or "")
                every = sorted(base + random_spans(content or "", ratio, base))
                counts = np.bincount([kind for _, kind, _ in base], minlength=3).tolist()
                rows.append([*counts, hashlib.sha256(write(base).encode()).hexdigest(), write(every)])
            types = [pa.int64()] * 3 + [pa.string()] * 2
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        scan, f"doc_id {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def secrets_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of all documents, with character models learned from the documents and from random strings."""
    documents = read_documents(spark, sf_dir)
    return find_secrets(documents, learn_ratio(training_tokens(documents).union(random_tokens(spark))))
