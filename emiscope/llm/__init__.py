"""Operators that prepare document collections for language-model training.

Each module holds one operator working on a DataFrame of documents (columns
``doc_id`` and ``text``, any others are carried or ignored as its docstring
says) or of web pages; :mod:`emiscope.llm.jobs` applies them to the stored
``documents``, ``pages`` and ``benchmark`` tables.
"""
