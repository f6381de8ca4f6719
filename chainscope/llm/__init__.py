"""Corpus preparation: cleaning, scoring, searching and mixing text collections.

Each module holds one operator with a general interface and, at its end, the
job that applies it to a whole table.
"""
