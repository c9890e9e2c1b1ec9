"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and a query
function of ``(spark, tables_dir)`` that applies it to a whole table. All
operators accept nulls in any column, repeated rows, empty tables and extra
columns; each module's docstring states what the odd cases give.
"""
