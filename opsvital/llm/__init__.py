"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and a function of
``(spark, folder)`` that applies it to the tables in a folder.  Nothing else in
the library imports this package.
"""
