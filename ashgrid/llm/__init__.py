"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface plus a job function of
``(spark, tables_dir)`` that applies it to a whole table.  Documents are rows
with a ``doc_id`` and a ``text``; a null text counts as an empty one.
"""
