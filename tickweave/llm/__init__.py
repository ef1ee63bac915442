"""Preparation of text corpora for language-model training.

Each module holds one operator: a function over DataFrames with its own general interface, and a
query function of ``(spark, base)`` that applies it to a whole table of the folder ``base``.
"""
