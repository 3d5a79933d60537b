"""Operators that turn a text corpus into training data for language models.

All operators take a DataFrame with an integer ``doc_id`` and a string ``text``, and follow these conventions:

- Null text is treated as empty. Text is never truncated.
- Other columns are never read, so they cannot cause name collisions. Filters pass them through unchanged.
- An empty input produces an empty result with the usual schema.
- Row-wise operators return one result per row, regardless of its id. Operators that compare documents identify
  them by id, as described in ``corpus.Corpus``.
"""
