"""Operators that prepare a text corpus for training language models.

A *document* is a row with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Operators process the full text without truncation and treat null text as an empty string.
- They return one row per input row, so duplicates are preserved and empty input gives empty output.
- Other columns are ignored. Columns added by an operator overwrite existing columns of the same
  name.
"""
