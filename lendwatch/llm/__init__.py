"""Operators for preparing language-model training text at scale.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out) and one query function of ``(spark, data_dir)`` that applies
it to a whole table. Nothing else in the library imports this package.
"""
