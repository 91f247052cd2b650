"""Operators that prepare text, conversations and embeddings for training language models.

Each module holds one operator over DataFrames and, below it, the job that
applies the operator to the tables of a folder.
"""
