"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and, next to it, the
query that applies it to a folder of tables with production parameters.
Nothing else in the package depends on this subpackage.
"""
