"""Corpus preprocessing for language-model training: cleaning, deduplication, scoring, tokenization and packing.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in the library imports
this package, so it can be left out of a deployment.
"""
