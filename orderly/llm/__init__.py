"""Preparation of text and embedding tables for training language models.

Every module holds one operator with its own general interface, and a thin
job ``(spark, source_dir) -> DataFrame`` that applies it to a whole table.
Nothing else in the library imports this package.
"""
