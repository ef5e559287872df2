"""Prepare text corpora for language-model training: filter, deduplicate, score and tokenize.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Any value may be
null, ids and entire rows may be duplicated, and other columns may have any name. Nothing else in
the library depends on this package.
"""
