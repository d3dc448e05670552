"""Prepare a text corpus for training language models: extract, filter, deduplicate, score and pack.

Document operators follow these conventions:

- They return one row per input row, with result columns appended to the input columns. A result column
  overwrites an input column of the same name; all other columns pass through unchanged, regardless of name.
- Null text is treated as an empty string, and text is never truncated.
- A document is identified by its id and text together. Rows that match on both get the same result, and
  null ids sort last.
- Empty input produces an empty result with the usual schema.
"""
