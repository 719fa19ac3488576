"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies the operators to the
``documents``, ``pages``, ``conversations`` and ``embeddings`` tables of a folder.
"""
