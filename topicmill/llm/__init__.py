"""Corpus preparation for language-model training: cleaning, scoring, deduplication and packing.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise:

* Null text is treated as an empty string, and long text is never truncated.
* Reports return one row per input row, including null and duplicate ids, with report columns only.
* Filters return rows unchanged and preserve all input columns, regardless of their names.
* Empty input produces an empty DataFrame with the usual output schema.
"""
