"""Text corpus preprocessing for language-model training.

Operators take a DataFrame with `doc_id` (an integer) and `text`. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Each row is a document. Duplicate rows are counted and returned separately, and ids need not be
  unique. Null ids are preserved and sort first.
- Other columns are ignored regardless of name, and functions that return documents preserve them.
- Empty input produces an empty result with the usual schema.
"""
