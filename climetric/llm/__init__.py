"""Preparation of text corpora for language-model training.

Every module holds one operator on a table of documents (or web pages);
``jobs`` binds them to a folder of tables.
"""
