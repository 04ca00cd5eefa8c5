"""Operators that turn a text corpus into training data for language models.

`docs` is always a DataFrame with an integer `doc_id` and a string `text`. All operators follow the
same input conventions:

- Rows with a null `doc_id` are dropped.
- Rows are deduplicated by `doc_id`, keeping the minimum non-null text. Identical texts with
  different ids are separate documents.
- Null text is treated as empty, and text is never truncated, regardless of length.
- Additional columns never affect the result, regardless of their names.
- Empty input produces empty output.

Nothing else in the library imports this package.
"""
