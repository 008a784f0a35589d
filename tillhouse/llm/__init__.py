"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null `doc_id` are skipped because they cannot be identified in the output.
- Each row is a separate document, even if the row or its `doc_id` is a duplicate.
- Extra columns are ignored, regardless of their names.
- An empty corpus produces an empty result with the usual schema.
"""
