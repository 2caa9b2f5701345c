"""Preparation of training text for language models.

Each module is one operator on a table of documents, embeddings or
conversations: a general function with its own parameters, and a thin job of
(spark, folder) that applies it to the named tables with production settings.
Operators read only the columns they are given by name, so further columns of
the input, whatever they are called, never disturb them.
"""
