"""Preparing text corpora for language-model training.

Each module holds one operator over a ``documents (doc_id, text, lang, source,
n_chars)`` table; ``jobs`` applies them to a folder of tables.
"""
