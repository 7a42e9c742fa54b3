"""Corpus preparation for training language models.

Archiving, filtering, near-duplicate removal, decontamination, privacy,
licensing and packing of text collections, each as an operator that takes a
DataFrame and returns one. ``queries`` applies them to a folder of tables.

Rows may repeat and any column may be null; a null text counts as an empty
one. Operators read only the columns they name, so further columns, whatever
they are called, do not disturb them.
"""
