"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrame to DataFrame with its
parameters, and a ``*_table`` function that applies it to a table folder. Nothing
else in the library imports this package.
"""
