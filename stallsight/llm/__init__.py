"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Other columns are passed through, unless a result column of the same name overwrites them.
- Per-document operators return one output row per input row.
- Cross-document operators use one row per ``doc_id``; see ``corpus.deduplicate_by_id``.
- Empty input produces an empty result with the usual schema.
"""
