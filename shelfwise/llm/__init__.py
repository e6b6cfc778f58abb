"""Corpus preparation for language-model training data, on DataFrames.

Each module holds one operator; ``queries`` applies them to the tables of a
folder.  Nothing else in the library imports this package.
"""
