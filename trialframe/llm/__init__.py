"""Corpus preparation for LLM training: filtering, deduplication, formatting and tokenisation.

The rest of the library does not depend on this subpackage. Its operators take and return
DataFrames. Other columns pass through unchanged, except that an output column replaces an input
column of the same name.
"""
