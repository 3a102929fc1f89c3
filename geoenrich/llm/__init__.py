"""Preparation of text and vector corpora for training language models.

Each module holds one operator on DataFrames. :mod:`geoenrich.llm.jobs` applies
them to a folder of tables.
"""
