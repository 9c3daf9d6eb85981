"""Text preprocessing for LLM training: filtering, deduplication, decontamination, formatting and packing.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`. Other columns, regardless of name,
are ignored, or passed through by the operators that return documents. Nothing else in the library imports this package.
"""
