"""Operators that prepare text corpora for language-model training.

Every module holds one operator: a general function over DataFrames and a job
of ``(spark, data_dir)`` that applies it to the tables of a folder.  Texts are
read whole; work inside tasks runs on Arrow batches with NumPy.
"""
