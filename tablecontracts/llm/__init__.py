"""Operators that prepare text corpora for training language models.

Each module holds one operator; `words` holds the word splitting that they
share. Nothing outside this subpackage imports it.
"""
