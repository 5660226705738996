"""Preparing text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``,
``lang``, ``source``) or of embedding vectors.  Operators take and return
DataFrames; ``queries`` applies them to the tables of a folder.
"""
