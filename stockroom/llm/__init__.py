"""Preparation of text corpora for training language models.

Nothing else in the library imports this package; it uses only the library's
general helpers (session, running sums).
"""
