"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function over a DataFrame, plus the job that applies it
to a folder of tables.  Nothing outside this package imports it.
"""
