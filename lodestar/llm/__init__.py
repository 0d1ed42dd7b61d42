"""Operators that prepare web-scale text for training language models.

Each module holds one operator over DataFrames of documents, pages or vectors;
``queries`` applies each of them to its whole table.
"""
