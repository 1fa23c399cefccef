"""Operators that prepare text and vectors for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions, and a
thin query of ``(spark, tables_dir)`` that applies it to a whole table.
Documents are rows with ``doc_id`` and ``text``; a null text counts as empty
unless a function says otherwise, and columns beside those two are carried or
ignored, never read.
"""
