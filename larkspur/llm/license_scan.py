"""Licence notices in text, found by diagonal voting.

Every pair of neighbouring words, hashed, is joined with the places of equal
pairs in known notices. A text that quotes a notice has its pairs on one
diagonal: word number less place in the notice is the same for all. Dropped or
added words move the rest of the quotation to a diagonal close by, so a
diagonal counts together with its neighbours. A notice is found where most of
its own pairs are.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.tables import read_documents

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Names of licences; each place where one stands is counted.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
#: Opening sentences of licences and customary notices, of at most 64 words each.
NOTICES = {
    "agpl": ["under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met"
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation"
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the Software), to deal in the Software without restriction"
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
#: Share of a notice's word pairs that must be found, and how far apart their diagonals may lie.
LEAST_SHARE = 0.85
NEIGHBOURS = 2


def _words(text: Column) -> Column:
    """Words of lower-case letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _pairs(texts: DataFrame, *columns: str) -> DataFrame:
    """Each word and the next one, with their hash and their place; a text without words has one row of nulls."""
    rows = texts.select(*columns, "words", F.posexplode_outer("words").alias("at", "word"))
    rows = rows.withColumn("next", F.get("words", F.col("at") + 1)).drop("words")
    return rows.withColumn("pair", F.xxhash64("word", "next"))


def notice_pairs(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, Sequence[str]]) -> DataFrame:
    """The word pairs of all phrases and notices: a small table, as large as the notices that are looked for."""
    known = [(label, text, True) for label, text in phrases.items()] + [(label, text, False) for label, own in notices.items() for text in own]
    rows = [F.struct(F.lit(n).alias("notice"), F.lit(l).alias("label"), F.lit(t).alias("text"), F.lit(p).alias("phrase")) for n, (l, t, p) in enumerate(known)]
    texts = spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", _words(F.col("text")))
    pairs = _pairs(texts.withColumn("size", F.size("words") - 1), "notice", "label", "phrase", "size")
    return pairs.filter("next is not null").withColumnsRenamed({"at": "place", "word": "known_word", "next": "known_next"})


def scan_licenses(
    documents: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, Sequence[str]] = NOTICES
) -> DataFrame:
    """The licences that each document names or quotes.

    ``documents`` has doc_id and text; other columns are ignored, and repeated
    rows are scanned one by one. A phrase is found where its words follow each
    other; a notice, of at most 64 words, also where a few of them differ.
    Null texts have no words.

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (where the first and the last of these start, from 0, or null),
    base_labels (labels of the phrases), labels (of phrases and notices; both
    sorted and comma-joined) and score (the largest share of one phrase or
    notice that was found, 0 to 1).
    """
    known = notice_pairs(documents.sparkSession, phrases, notices)
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", _words(F.col("text")).alias("words"))
    words = _pairs(texts.withColumn("n_words", F.size("words")), "row", "doc_id", "n_words")
    met = words.join(F.broadcast(known), "pair", "left")
    # The first word stands for the text, found or not. Of pairs with one hash, only equal words count.
    same = (F.col("word") == F.col("known_word")) & (F.col("next") == F.col("known_next"))
    hits = met.filter("notice is not null or at = 0 or at is null").select(
        *["row", "doc_id", "n_words", "notice", "label", "phrase", "size"],
        (F.col("at") - F.col("place")).alias("diagonal"),
        F.when(same, F.expr("shiftleft(1L, place)")).otherwise(0).alias("place"),
    )
    votes = hits.groupBy("row", "doc_id", "n_words", "notice", "label", "phrase", "size", "diagonal").agg(
        F.bit_or("place").alias("found")
    )
    near = Window.partitionBy("row", "notice").orderBy("diagonal").rangeBetween(-NEIGHBOURS, NEIGHBOURS)
    together = F.when(F.col("phrase"), F.col("found")).otherwise(F.bit_or("found").over(near))
    votes = votes.withColumn("share", F.coalesce(F.bit_count(together) / F.col("size"), F.lit(0.0)))
    base, quoted = F.col("phrase") & (F.col("share") == 1), ~F.col("phrase") & (F.col("share") >= LEAST_SHARE)
    labels = lambda found: F.array_join(F.array_sort(F.collect_set(F.when(found, F.col("label")))), ",")
    place = F.when(base, F.col("diagonal")).cast("long")
    return votes.groupBy("row", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(place).alias("first_word"),
        F.max(place).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(base | quoted).alias("labels"),
        F.max("share").alias("score"),
    ).drop("row")


def licenses_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that all documents name or quote."""
    return scan_licenses(read_documents(spark, sf_dir))
