"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Throughout this package, null
text is treated as empty, null ids sort last, extra columns are ignored or passed through
regardless of their names, and empty input produces an empty result.
"""
