"""Prepare text corpora for language-model training: filter, deduplicate, tokenize and pack.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless an
operator documents otherwise:

* Null text is treated as an empty string, and text is never truncated.
* A null ``doc_id`` is treated as a regular ID and sorts last.
* Duplicate rows are preserved: a per-document report has one row per input row.
* Empty input produces an empty result with the usual schema.
* Extra columns may have any name. Reports omit them, and filters pass them through unchanged.
"""
