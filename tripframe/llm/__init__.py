"""Operators for preparing text corpora for language-model training.

Each module holds one operator on Spark DataFrames; ``queries`` applies them
to the tables ``documents``, ``pages`` and ``labels``.
"""
