"""Text corpus preprocessing for training: filtering, deduplication, token counting and packing.

Every operator takes a DataFrame with `doc_id` and `text` and ignores all other columns, regardless of their names.
Empty input produces empty output. Nothing outside this package depends on it.
"""
