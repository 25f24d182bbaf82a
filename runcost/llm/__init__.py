"""Operators that prepare text corpora for language-model training.

They score, clean, deduplicate and mix a table of documents. Nothing else in the library needs them.
"""
