"""Operators of a training-data pipeline: deduplication, quality, mixing, extraction, tokens, search.

Each module holds one operator with a general interface (DataFrames and parameters in, DataFrames
out) and one query function ``(spark, data_dir)`` that applies it to its whole table.
"""
