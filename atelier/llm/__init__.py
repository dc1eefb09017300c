"""Operators for preparing language-model training data.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out) and one query function ``(spark, data_dir)`` that applies it to
a whole table of a data folder.
"""
