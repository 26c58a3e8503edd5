"""Licence scan against a plain search for the phrases, and edited notices."""

import re

from larkspur.llm import license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def places(text):
    words = WORD.findall((text or "").translate(UPPER))
    known = {label: phrase.split() for label, phrase in license_scan.PHRASES.items()}
    return words, [(at, label) for at in range(len(words)) for label, own in known.items() if words[at : at + len(own)] == own]


def test_phrases_equal_a_plain_search(spark, documents, nothing, texts):
    said = "The MIT License, the mit-license; GNU GENERAL public license. General license, Éapache license mit"
    rows = [(1000 + i, t) for i, t in enumerate([said, said * 40, "license mit", "mit", "MIT\x00license"])]
    found = {r.doc_id: r for r in license_scan.scan_licenses(documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    for doc_id, text in [*enumerate(texts), *rows]:
        words, hits = places(text)
        at, row = [a for a, _ in hits], found[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(hits))
        assert (row.first_word, row.last_word) == (min(at, default=None), max(at, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in hits}))
        assert 0 <= row.score <= 1 and set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""}
    assert license_scan.scan_licenses(nothing).count() == 0


def test_edited_notices_are_found(spark):
    notice = license_scan.NOTICES["mit"][0].split()
    less, more = " ".join(notice[:9] + notice[10:]), " ".join([*notice[:15], "certain", *notice[15:]])
    texts = {"mit": f"x y {less} z", "mit ": more, "cc-by-nc": "Licensed under CC BY-NC 4.0.", "": "licensed under cc, free of charge, to any person", "bsd,mit": license_scan.NOTICES["bsd"][0] + "\n" + more}
    rows = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = license_scan.scan_licenses(rows.union(rows.limit(0))).collect()
    assert {r.doc_id: r.labels for r in found} == {label: label.strip() for label in texts}
    assert all(r.base_labels == "" and r.n_base == 0 for r in found)


def test_repeated_rows_are_scanned_one_by_one(spark):
    rows = spark.createDataFrame([(1, "mit license", "a"), (1, "mit license", "a"), (None, "x", None)], "doc_id long, text string, label string")
    found = license_scan.scan_licenses(rows).collect()
    assert sorted((r.doc_id or 0, r.n_base) for r in found) == [(0, 0), (1, 1), (1, 1)]


def test_known_notices_fit_their_marks():
    assert all(len(WORD.findall(text.translate(UPPER))) <= 64 for own in license_scan.NOTICES.values() for text in own)
