"""Corpus operators against brute-force versions on small made-up rows."""

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larkspur.llm import bpe, exact_dedup, fixity_audit, language_id, line_dedup, mixing, quality_model, quality_rules, secret_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_exact_duplicates(documents, nothing, texts):
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    found = by_id(exact_dedup.exact_duplicates(documents))
    assert len(found) == len(texts)
    for i, text in enumerate(plain):
        group = [k for k, other in enumerate(plain) if other == text]
        keep = min(group, key=lambda k: (-len(texts[k] or ""), k))
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert tuple(found[i]) == (i, keep, len(group), keep == i, digest)
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_one_of_repeated_rows_stays(documents):
    twice = documents.filter("doc_id < 3").union(documents.filter("doc_id < 3"))
    found = exact_dedup.exact_duplicates(twice).filter("kept")
    assert sorted(row.keep_id for row in found.collect()) == [0, 1, 2]


def test_latin_words_are_split_as_all_others():
    rng = np.random.default_rng(3)
    for signs in ([chr(c) for c in range(256)], list(" \n\x85\x1c'sab1¼_")):
        for _ in range(300):
            text = "".join(rng.choice(signs, 200))
            assert bpe.LATIN_WORD.findall(text) == bpe.WORD.findall(text)


def repeated_passages(texts, least=50):
    """Lines to delete of each text, from all shortest runs of lines with 50 words or more."""
    lines = [[(k, x, len(WORD.findall(x))) for k, x in enumerate((t or "").split("\n")) if WORD.search(x)] for t in texts]
    runs = {}
    for i, own in enumerate(lines):
        for s in range(len(own)):
            for e in range(s, len(own)):
                n = sum(w for _, _, w in own[s : e + 1])
                if n >= least:
                    runs.setdefault(tuple(x for _, x, _ in own[s : e + 1]), set()).add((i, s))
                    break
            for f in range(s, -1, -1):
                if sum(w for _, _, w in own[f : s + 1]) >= least:
                    runs.setdefault(tuple(x for _, x, _ in own[f : s + 1]), set()).add((i, f))
                    break
    cut = {i: set() for i in range(len(texts))}
    for run, places in runs.items():
        (j, q), *later = sorted(places)
        for i, s in later:
            cut[i].update(lines[i][k][0] for k in range(s, s + len(run)) if i != j or k >= q + len(run))
    return cut


def test_repeated_passages(documents, nothing, texts):
    cut = repeated_passages(texts)
    found = by_id(line_dedup.without_repeated_lines(documents))
    for i, text in enumerate(texts):
        wanted = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in cut[i])
        assert (found[i].text, found[i].n_removed) == (wanted, len(cut[i]))
    assert any(cut.values())
    assert line_dedup.without_repeated_lines(nothing).count() == 0


def test_a_text_that_repeats_itself_keeps_one_passage(spark):
    # Made-up texts of equal lines, and one with clashing column names.
    texts = ["one two three\n" * 30, "a b c d e f g\nh i j k l m n\n" * 12, "x y\n" * 10]
    frame = spark.createDataFrame([(i, t, i, i) for i, t in enumerate(texts)], "doc_id long, text string, doc long, repeated long")
    cut = repeated_passages(texts)
    for row in line_dedup.without_repeated_lines(frame).collect():
        assert row.n_removed == len(cut[row.doc_id]) and row.doc == row.repeated == row.doc_id
        assert row.doc_id == 2 or 50 <= len(WORD.findall(row.text)) <= 60


def test_quality_measures(documents, nothing, texts):
    found = by_id(quality_rules.quality_verdicts(documents))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)] if len(words) < 2000 else []
        covered = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(8)}
        full = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = found[i]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(full) - len(set(full)), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert found[0].kept and not quality_rules.quality_verdicts(nothing).count()


def test_rules_reject_what_is_no_prose(spark):
    # Made-up texts: plain words, then one that each rule alone rejects, then several at once.
    prose = [f"ordinary{k} words" for k in range(15)]
    texts = [" ".join(prose), " ".join(f"{w} #$%" for w in prose), " ".join(prose).upper(), " ".join(f"{w}!!!" for w in prose)]
    texts += [" ".join(chr(0x4E00 + k) for k in range(40)), "\n".join(f"{w}\nequal\nlines" for w in prose), " ".join(f"{w.upper()}!!!#$%" for w in prose), "too few"]

    def kept(text):
        words, rows = WORD.findall(text), text.split("\n")
        chars, full = len("".join(words)), [r for r in rows if WORD.search(r)]
        return not (
            len(words) < 20
            or sum(c in "#*$%&|<>" for c in text) > 0.1 * chars
            or sum("A" <= c <= "Z" for c in text) > 2 * sum("a" <= c <= "z" for c in text)
            or sum(c in "!?" for c in text) > 0.1 * chars
            or abs(chars / len(words) - 11) > 9
            or 2 * (len(full) - len(set(full))) > len(rows)
        )

    frame = spark.createDataFrame(list(enumerate(texts * 40)), "doc_id long, text string").coalesce(1)
    for sample_rows in (0, 5, 1000):
        found = by_id(quality_rules.quality_verdicts(frame, sample_rows=sample_rows))
        assert [found[i].kept for i in range(len(found))] == [kept(t) for t in texts] * 40
        assert [found[i].n_symbols for i in range(8)] == [sum(c in "#*$%&|<>" for c in t) for t in texts]
    assert [kept(t) for t in texts] == [True] + [False] * 7


def test_order_of_rules_changes_no_verdict(documents):
    one = quality_rules.quality_verdicts(documents)
    other = quality_rules.quality_verdicts(documents, rules=quality_rules.RULES[::-1], sample_rows=0)
    assert one.exceptAll(other).count() == 0


def test_languages(spark, documents, nothing):
    # Made-up sentences in two languages.
    known = [("the cat and the other thing with this", "en"), ("der Hund und die andere Sache mit dem Ding", "de")] * 20
    tables = language_id.learn_languages(spark.createDataFrame(known, "text string, lang string"))
    asked = [(0, "this other cat"), (1, "UND DIE SACHE"), (2, None), (3, "12 !?"), (4, "")]
    found = by_id(language_id.predict_language(spark.createDataFrame(asked, "doc_id long, text string"), tables))
    assert [found[i].lang_pred for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= row.score <= 1 for row in found.values())
    assert {r.lang_pred for r in language_id.predict_language(documents, language_id.learn_languages(nothing)).collect()} == {"und"}


def test_secrets(spark, documents):
    # Made-up credentials.
    text = 'é password = "abcdef123456" AKIAABCDEFGHIJKLMN token: short 0123456789abcdef qZ7xK2pW9vR4tB8nM3sL'
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    samples = [("qW3rT9zX5cV1bN7m" * 3, True), ("K8jH4gF2dS6aP0oI" * 3, True)] * 40 + [("ordinary_identifier", False)] * 200
    ratio = secret_scan.learn_ratio(spark.createDataFrame(samples, "token string, secret boolean"))
    found = by_id(secret_scan.find_secrets(rows, ratio))
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 1, 1)
    assert found[1].spans.startswith("assign:2:26,access:28:46,hex:60:76")
    assert found[2].spans == "" and found[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert secret_scan.find_secrets(documents, ratio).count() == documents.count()


def test_random_tokens_of_every_alphabet_are_found(spark):
    # Made-up keys, and made-up prose to learn ordinary words from.
    rng = np.random.default_rng(8)
    prose = [" ".join("".join(rng.choice(["tion", "er", "an", "ing", "st", "or", "al"], 5)) for _ in range(60)) for _ in range(40)]
    learned = secret_scan.training_tokens(spark.createDataFrame([(t,) for t in prose], "text string"))
    ratio = secret_scan.learn_ratio(learned.union(secret_scan.random_tokens(spark)))
    capitals, mixed = list("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), list("ABCDEFGHIJKLMnopqrstuvwxyz0123456789")
    for signs in (capitals, mixed):
        keys = ["".join(rng.choice(signs, 24)) for _ in range(200)]
        found = secret_scan.random_spans(" ".join(keys), ratio, [])
        assert len(found) > 180 and found[0][2] - found[0][0] == 24
    ordinary = " ".join(prose) + " " + " ".join(prose).upper()
    assert len(secret_scan.random_spans(ordinary, ratio, [])) < 0.01 * len(ordinary.split())


def test_known_spans_are_passed_over_in_one_walk():
    ratio = np.ones((secret_scan.SYMBOLS, secret_scan.SYMBOLS))
    text = "\n".join(["0123456789abcdef" * 2, "token=" + "Zz9" * 8, "Q" * 30] * 20_000)
    base = secret_scan.base_spans(text)
    found = secret_scan.random_spans(text, ratio, base)
    assert len(base) == 40_000 and len(found) == 20_000 and {text[s:e] for s, _, e in found} == {"Q" * 30}


def test_encoding_equals_the_library(documents, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    found = by_id(bpe.encode_documents(documents, bpe.read_vocabulary()))
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert found[i].decoded == (text or "")


def test_special_tokens_and_odd_words():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    texts = ["a<|endoftext|> b<|endoftext|>", "aaaa" * 99, "  \n \t x", "it's we'll", "½ ² ٣", "՘ὠ0"]
    for text, ids in zip(texts, bpe.Vocabulary(bpe.read_vocabulary()).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_quality_model_separates_held_out_rows(spark):
    # Made-up prose, and made-up junk in capitals.
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("abcdefg"), 5))
    rows = [(i, " ".join(word() for _ in range(40)), 200) for i in range(300)]
    rows = [(i, t.upper().replace(" ", "!! ") if i % 4 == 0 else t, n) for i, t, n in rows] + [(300, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(7, None)], "doc_id long, quality int")
    metadata = [F.length(F.bin("n_chars"))]
    found = by_id(quality_model.score_quality(documents, quality_model.learn_quality(documents, labels, metadata), metadata))
    assert len(found) == 301 and all(0 <= row.score <= 1 for row in found.values())
    assert all((found[i].score > 0.5) == (i % 4 > 0) for i in range(200, 300))


def test_shortages_go_to_siblings_first():
    leaves = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000}
    weights = {"top": {"a": 0.5, "b": 0.5}, "low": {"x": 0.5, "y": 0.5}}
    assert mixing.leaf_budgets(leaves, weights, ["top", "low"], 400, 1) == pytest.approx({("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 200})
    # Beyond what all siblings have, the rest goes up a level.
    assert mixing.share_out(3000, [1, 1], [1010, 2500]) == pytest.approx([1010, 1990])


def test_mixture_keeps_to_budgets(documents, nothing, texts):
    levels = {"source": F.col("source")}
    weights = {"source": {"src1": 0.7, "src9": 0.3, "unknown": 0.0}}
    rows = mixing.mix(documents, levels, weights, budget=20_000, epochs=3).collect()
    words = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    longest = max(words.values())
    for source, share in (("src1", 14_000), ("src9", 6_000)):
        held = sum(n for i, n in words.items() if [None, "src1", "src9"][i % 3] == source)
        taken = sum(words[r.doc_id] for r in rows if r.source == source)
        assert taken <= min(20_000, 3 * held) and taken >= min(share, 3 * held) - longest
    assert not any(r.source is None for r in rows)
    assert mixing.mix(nothing, levels, weights).count() == 0


def test_natural_shares_take_every_document_once(spark):
    rows = [(i, "word " * (1 + i * i % 37), f"s{i % 331}", f"l{i % 7}") for i in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    mixed = mixing.mix(documents, {"lang": F.col("lang"), "source": F.col("source")}, {})
    assert sorted(r.doc_id for r in mixed.collect()) == list(range(2000))


def test_audit_finds_each_fault(spark):
    # Made-up records; the replica has one altered, one missing and one added.
    rows = [(f"a{i % 2}", i * 9000, i, f"record {i}") for i in range(300)]
    master = spark.createDataFrame(rows, "archive string, offset long, record_id long, record string")
    other = [(a, o, i, "changed" if i == 250 else r) for a, o, i, r in rows if i != 11] + [("a2", 5, 900, "new")]
    replica = spark.createDataFrame(other, master.schema)
    found = {(row.record_id, row.status) for row in fixity_audit.audit(master, replica).collect()}
    assert found == {(250, "altered"), (11, "missing"), (900, "added")}
    assert fixity_audit.audit(master, master).count() == 0
