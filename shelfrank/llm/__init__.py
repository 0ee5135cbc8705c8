"""Operators that prepare a text corpus for training language models.

They take and return DataFrames, and follow these conventions unless documented otherwise:

- Each input row produces one output row. Duplicates and null ids are preserved, and empty input gives empty output.
- Other columns pass through unchanged. An input column with the same name as an output column is overwritten.
- Texts are never truncated. Offsets are zero-based code point positions, and end offsets are exclusive.
"""
