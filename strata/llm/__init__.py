"""Corpus preparation for language-model training.

Each module holds one operator over a table of documents (or of web pages);
``jobs`` runs each of them over the tables in a folder.
"""
