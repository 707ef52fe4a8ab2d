"""Operators for preparing text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames.  A corpus is a table of
``documents`` with the columns ``doc_id, text, lang, source, n_chars``.
"""
