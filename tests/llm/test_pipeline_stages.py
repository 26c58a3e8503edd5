"""Each stage of the corpus pipeline on its own input."""

import corpus_pipeline as pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, _id string, lang_pred string, row int"
ENGLISH = "the cat sat on the mat and then it went to the house with all of the others"
GERMAN = "der hund und die katze sind nicht in dem haus sondern auf der strasse mit ihm"


def made(spark, rows):
    """Made-up documents with extra columns that bear names used inside the stages."""
    return spark.createDataFrame([(i, text, lang, f"x{i}", "own", 7) for i, text, lang in rows], SCHEMA)


def kept(frame):
    return sorted(r.doc_id for r in frame.collect())


def test_language_fills_gaps_and_rejects_texts_without_one(spark):
    known = [(i, " ".join(text.split()[i % 5 :]), lang) for i in range(20) for text, lang in [((ENGLISH, "en"), (GERMAN, "de"))[i % 2]]]
    docs = made(spark, [*known, (50, ENGLISH, None), (51, GERMAN, None), (52, None, "en"), (53, "12 + 3", "en"), (54, "", None), (None, ENGLISH, "en")])
    found = pipeline.known_language(spark, docs, "")
    assert found.columns == docs.columns
    rows = {r.doc_id: r for r in found.collect()}
    assert sorted(rows) == [*range(20), 50, 51]
    assert (rows[50].lang, rows[51].lang, rows[3].lang) == ("en", "de", "de")
    assert all((r._id, r.lang_pred, r.row) == (f"x{i}", "own", 7) for i, r in rows.items())


def test_one_of_each_text_stays(spark):
    docs = made(spark, [(1, "a b", None), (2, "a  b", "en"), (3, "ab\n", "en"), (4, "a B", None), (4, "a B", None), (5, None, None)])
    found = pipeline.one_of_each_text(spark, docs, "")
    assert found.columns == docs.columns and kept(found) == [2, 4, 5]


def test_one_of_near_copies_stays(spark):
    words = [f"w{i}" for i in range(60)]
    near, far = [*words[:-1], "end"], [*words[:30], *(f"v{i}" for i in range(30))]
    docs = made(spark, [(3, " ".join(words), "en"), (8, " ".join(near), None), (9, " ".join(far), "en"), (10, "", None), (11, "one two", None)])
    found = pipeline.one_of_near_copies(spark, docs, "")
    assert found.columns == docs.columns and kept(found) == [3, 9, 10, 11]


def test_mixture_returns_whole_documents(spark, documents):
    found = pipeline.target_mixture(spark, documents.drop("epoch"), "")
    assert found.columns == documents.drop("epoch").columns
    assert found.count() and found.exceptAll(documents.drop("epoch").crossJoin(spark.range(20)).drop("id")).count() == 0


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES[:4]], ids=[name for name, _ in pipeline.STAGES[:4]])
def test_stages_of_no_documents(spark, stage):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert stage(spark, docs, "").collect() == []
