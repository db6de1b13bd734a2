"""Operators for preparing text and web corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame,
and a ``*_job(spark, folder)`` that applies it to a folder of corpus tables.
"""
