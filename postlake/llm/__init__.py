"""Operators that prepare a text corpus for training language models.

Each module holds one operator: a function over DataFrames with its own
parameters. ``jobs`` applies them to the stored tables. Nothing else in the
library imports this subpackage.
"""
