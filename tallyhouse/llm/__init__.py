"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise,
they preserve all input rows, including duplicates, and add their output columns. Existing columns
with the same names are overwritten, and empty input produces an empty result.
"""
