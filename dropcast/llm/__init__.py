"""Preparing text corpora for language-model training, as distributed Spark jobs.

Every module holds one operation with a general interface on DataFrames, and a
``*_table(spark, data_dir)`` function that applies it to a whole stored table.
"""
