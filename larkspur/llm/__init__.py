"""Preparation of text corpora for training language models, as Spark jobs.

Every operator takes DataFrames and returns DataFrames; ``documents`` tables
have the columns doc_id, text, lang, source and n_chars. Queries that read a
folder of tables end in ``_query`` and sit beside their operator.
"""
