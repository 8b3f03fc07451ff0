"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames, and the
query functions ``(spark, tables_root)`` that apply it to the stored tables.
"""
