"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, and returns one
row per input row. All operators follow these conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- Other columns are ignored, regardless of name, unless the operator documents that it reads them.
- Rows with the same ``doc_id`` and ``text`` are treated as a single document. Each row gets that
  document's result, and they are not counted as duplicates of each other.
- Rows with the same id but different text are distinct documents. Null ids sort last.
"""
