"""Operators for preparing text corpora that train language models.

Each module holds one operator with a general DataFrame interface and a thin
job ``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
"""
