"""Corpus preparation for LLM training: filtering, deduplication, PII handling, web archives and tokenization.

Operators take DataFrames, usually documents with ``doc_id`` and ``text`` columns; ``queries`` applies each operator
to the tables in a data directory. Nothing else in the library imports this subpackage.
"""
