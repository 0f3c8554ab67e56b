"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns one; ``jobs`` applies them to the
``documents`` and ``pages`` tables of a data folder.
"""
