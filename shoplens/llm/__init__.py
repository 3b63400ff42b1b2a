"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a table of documents or web pages. Nothing
else in the library imports this package; it uses the library's session and
working-folder helpers only.
"""
