"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text`` and reads no other column,
so additional columns may have any name. Null text is treated as empty, text is never truncated,
and an empty input produces an empty result.

Per-document operators return one row per input row. Cross-document operators work on the output
of ``corpus.deduplicate_by_id``, which has one row per non-null id.
"""
