"""Byte-pair encoding over a trie of distinct words, and decoding.

A byte-pair encoding can be read off the last token of every prefix of a word:
it is the one vocabulary entry that ends the prefix and that the merge rules
would leave separate from the last token of what precedes it. So the distinct
words of a batch go into a trie, a depth-first walk carries the last tokens
down, and a prefix that many words share is worked out once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from larkspur.llm.tables import read_documents

VOCABULARY = "byte_bpe_50k.json"
#: How byte-level vocabularies split text into words: contractions, letters, digits, other signs, white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LETTERS, _DIGITS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
#: The same for Latin-1 text, whose few letters, digits and white space can be listed: a faster pattern.
LATIN_WORD = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_DIGITS}]+| ?[^{_SPACES}{_LETTERS}{_DIGITS}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
#: From here on, Unicode versions differ in what is a letter; the tokenizer library then splits the text.
VERSIONED = regex.compile("[԰-\U0010ffff]")
MOST_KNOWN_WORDS = 500_000
BATCH_ROWS = 1024


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def _is_latin(text: str) -> bool:
    """Whether a text keeps to Latin-1: told much faster than by a pattern."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class Vocabulary:
    """Tokens, merge ranks and the encoder of one byte-level BPE vocabulary file's content."""

    def __init__(self, content: str) -> None:
        model = json.loads(content)
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        spell = lambda token: bytes(byte_of[letter] for letter in token)
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        ids = {token: i for token, i in model["model"]["vocab"].items() if token not in self.special}
        spelled = {i: spell(token) for token, i in ids.items()} | {i: token.encode() for token, i in self.special.items()}
        self.bytes_of = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(merges)}
        # A token's first and last part, and the rank of the merge that made it.
        self.parts = {}
        for r, (a, b) in enumerate(merges):
            self.parts.setdefault(ids[a + b], (ids[a], ids[b], r))
        self.id_of = {spell(t): i for t, i in ids.items() if len(spell(t)) == 1 or i in self.parts}
        self.beginnings = {token[:n] for token in self.id_of for n in range(1, len(token) + 1)}
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.bytes_of))]
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.edges: dict[int, list[tuple[int, float]]] = {}
        self.separate: dict[int, bool] = {}
        # A few tokens may be out of reach: their own bytes merge in another way.
        self.id_of = {t: i for t, i in self.id_of.items() if i not in self.parts or self._stay_whole(i)}

    @classmethod
    def of(cls, state: dict) -> Vocabulary:
        """The vocabulary whose attributes are given; words that it comes to know are known to all made from them."""
        vocabulary = cls.__new__(cls)
        vars(vocabulary).update(state)
        return vocabulary

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at one end of ``token`` as it grows, each with the rank of the merge that ends it."""
        key = 2 * token + side
        if key not in self.edges:
            edge, rank = [], float("inf")
            while token in self.parts:
                edge.append((token, rank))
                rank = self.parts[token][2]
                token = self.parts[token][side]
            self.edges[key] = [*edge, (token, rank)][::-1]
        return self.edges[key]

    def stay_separate(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether the merge rules keep two neighbouring tokens apart (until the merge of rank ``before``)."""
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, grows_a), (b, grows_b) = ends[i], starts[j]
            across = self.rank.get((a, b), float("inf"))
            # Of equal ranks the leftmost pair merges first.
            if across < before and across < grows_a and across <= grows_b:
                return False
            if grows_a == grows_b == float("inf"):
                return True
            if grows_a <= grows_b:
                i += 1
            else:
                j += 1

    def _stay_whole(self, token: int) -> bool:
        """Whether encoding a token's own bytes gives that token."""
        left, right, rank = self.parts[token]
        return self.stay_separate(left, right, rank)

    def encode_words(self, words: Iterable[str]) -> None:
        """Encode distinct words by one depth-first walk over their trie.

        Sorted words are their trie in depth-first order: each branches off
        from the one before it where their common prefix ends. The states of
        that prefix are kept, and only the nodes below it are worked out.
        """
        id_of, beginnings, separate, packed = self.id_of, self.beginnings, self.separate, self.packed
        # Down the present path: the last token, where it starts, and the first start from which a token can still grow.
        tokens, starts, firsts = [-1], [0], [0]
        before = b""
        for word in sorted(words):
            path = word.encode()
            shared = 0
            for a, b in zip(path, before):
                if a != b:
                    break
                shared += 1
            before = path
            del tokens[shared + 1 :], starts[shared + 1 :], firsts[shared + 1 :]
            first = firsts[shared]
            for end in range(shared + 1, len(path) + 1):
                while path[first:end] not in beginnings:
                    first += 1
                for start in range(first, end):
                    token = id_of.get(path[start:end])
                    if token is not None:
                        left = tokens[start]
                        if left < 0:
                            break
                        pair = left << 32 | token
                        apart = separate.get(pair)
                        if apart is None:
                            apart = separate[pair] = self.stay_separate(left, token)
                        if apart:
                            break
                else:
                    raise ValueError("the vocabulary lacks a single-byte token")
                tokens.append(token)
                starts.append(start)
                firsts.append(first)
            ids, at = [], len(path)
            while at:
                ids.append(packed[tokens[at]])
                at = starts[at]
            self.known[word] = b"".join(reversed(ids))

    def split(self, text: str) -> list[str]:
        if _is_latin(text):
            return LATIN_WORD.findall(text)
        if VERSIONED.search(text):
            splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
            return [text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text)]
        return WORD.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        pieces = []
        for text in texts:
            parts = self.split_special.split(text) if self.split_special and "<|" in text else [text]
            pieces.append([part if part in self.special else self.split(part) for part in parts])
        distinct = set().union(*(part for text in pieces for part in text if isinstance(part, list)))
        if len(self.known) + len(distinct - self.known.keys()) > MOST_KNOWN_WORDS:
            self.known.clear()
        self.encode_words(distinct - self.known.keys())
        one = lambda p: b"".join(map(self.known.__getitem__, p)) if isinstance(p, list) else self.packed[self.special[p]]
        return [b"".join(map(one, text)) for text in pieces]

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def read_vocabulary(folder: str | None = None) -> str:
    """The content of the vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's token ids, and the text that they decode to.

    ``vocabulary`` is the content of a vocabulary file. It is prepared once and
    broadcast: its size does not depend on the documents. A null text counts as empty and has no tokens. The strings of special
    tokens are encoded as those tokens. Rows are encoded one by one, repeated
    ones too, and other columns are ignored.

    Returns doc_id, ids (little-endian unsigned 32-bit integers), n_tokens and
    decoded.
    """

    # Tasks of one worker process share the broadcast value, and with it the words encoded so far.
    shared = documents.sparkSession.sparkContext.broadcast(vars(Vocabulary(vocabulary)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = Vocabulary.of(shared.value)
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                rows = batch.slice(at, BATCH_ROWS)
                ids = vocab.encode([t or "" for t in rows.column("text").to_pylist()])
                columns = [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())]
                decoded = pa.array(map(vocab.decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *columns, decoded], ["doc_id", "ids", "n_tokens", "decoded"]
                )

    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(encode, f"doc_id {id_type}, ids binary, n_tokens long, decoded string")


def digests(encoded: DataFrame) -> DataFrame:
    """Encoded documents with SHA-256 digests in place of ids and text."""
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def encode_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents encoded and decoded again, as digests."""
    return digests(encode_documents(read_documents(spark, sf_dir), read_vocabulary()))
