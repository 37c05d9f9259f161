"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents, pages or vectors. Import the
module you need; nothing else in the library depends on this subpackage.
"""
