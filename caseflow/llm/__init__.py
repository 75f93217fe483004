"""Preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of documents, pages or
vectors; ``queries`` applies them to the tables of a data folder.
"""
