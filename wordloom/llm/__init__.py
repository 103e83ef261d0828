"""LLM training data preparation: filtering, deduplication, mixing, encoding and packing.

Nothing else in the library depends on this subpackage. Its operators take DataFrames. Document
tables have the columns ``doc_id`` and ``text`` unless a parameter specifies otherwise.
"""
