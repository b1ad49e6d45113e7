"""Preparing text and vectors for language-model training.

Each module is one operator over DataFrames; ``queries`` applies them to the
tables of a folder. Nothing outside this package imports it.
"""
