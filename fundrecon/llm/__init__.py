"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames, and a
``run_...`` function that applies it to the tables of a folder. Work that
needs whole texts runs in Arrow batches inside Spark tasks; grouping, joins
and counts are left to Spark.
"""
