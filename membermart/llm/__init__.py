"""Operators that prepare a text corpus for training language models.

Each module holds one operator on a DataFrame of documents (an id column and a text
column, by default ``doc_id`` and ``text``) and the job that applies it to the tables
of a folder. Other packages of this library do not depend on this one.
"""
