"""From raw documents to token sequences for training, in five stages.

Each stage reads what the one before it kept. All but the last return
documents with their own columns; the last returns their token ids. Documents
are told apart by doc_id: a row without one goes in the first stage, as does a
text in which no language can be told. Any other column may be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm import bpe, exact_dedup, language_id, mixing, ngram_join
from larkspur.llm.tables import read_documents, saved


def _keep(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose doc_id is among the chosen ones."""
    return docs.join(chosen.select("doc_id").distinct(), "doc_id", "leftsemi")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; a missing language is filled in."""
    found = language_id.predict_language(docs, language_id.learn_languages(docs))
    found = found.filter(F.col("lang_pred") != language_id.UNDETERMINED).groupBy("doc_id").agg(F.min("lang_pred").alias("lang_pred"))
    rows = docs.select(F.struct("*").alias("row")).join(found, F.col("row.doc_id") == F.col("doc_id"))
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    return rows.select(*[lang if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact copies, and one row of each identifier."""
    return _keep(docs, exact_dedup.exact_duplicates(docs).filter("kept")).dropDuplicates(["doc_id"])


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _keep(docs, ngram_join.near_duplicates(docs).filter("doc_id = component_id"))


def target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the target mixture; one that is used in several epochs comes several times."""
    return mixing.mix(docs, mixing.document_levels(), mixing.WEIGHTS).drop("epoch")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's tokens, with digests of the ids and of the decoded text."""
    encoded = bpe.encode_documents(docs, bpe.read_vocabulary())
    return encoded.select("doc_id", "n_tokens", "ids", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_each_text),
    ("near duplicates", one_of_near_copies),
    ("mixture", target_mixture),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, keeping each stage's result in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
