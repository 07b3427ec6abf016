"""Operators that prepare text and vectors for training language models.

Ids name documents: rows that repeat an id count as repeats of one document.
"""
