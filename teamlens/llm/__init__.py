"""Operators for preparing text corpora and embeddings as training data.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to a folder of tables. Nothing outside this subpackage imports it.
"""
