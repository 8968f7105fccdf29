"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the jobs that apply it to the tables ``documents``,
``embeddings``, ``pages``, ``benchmark``, ``labels`` and ``conversations``.
"""
