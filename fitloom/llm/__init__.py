"""Text corpus preprocessing for language model training.

Document operators read the ``doc_id`` (integer) and ``text`` columns and ignore all others, regardless of
name. Null text is treated as empty, text is never truncated, and empty input produces empty output. Each
operator documents how it handles null and duplicate ids.
"""
