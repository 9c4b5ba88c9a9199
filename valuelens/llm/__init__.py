"""Preparing text, pages and vectors for training language models.

Every module here works on plain DataFrames; ``queries`` applies the operators to a folder of tables.
"""
