"""Operators that prepare text corpora for training language models.

Every operator is a function over DataFrames with its own parameters; ``jobs`` applies each one to
a folder of tables. Nothing outside this package depends on it.
"""
