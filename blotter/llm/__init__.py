"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of documents (or pages).  The
work on text is vectorised: Spark hands a task Arrow batches, ``tokens`` turns
their UTF-8 bytes into arrays of word positions and hashes, and Spark's shuffles
bring together what belongs together.  ``queries`` applies the operators to the
tables of a folder.
"""
