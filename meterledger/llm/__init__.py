"""Operators that prepare large text corpora for training language models.

Each module holds one operator as functions from DataFrame to DataFrame, and
``queries`` applies them to the tables of a source folder.
"""
