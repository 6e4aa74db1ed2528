"""Operators for preparing language-model training text.

Each module holds one operator as a function from DataFrames to DataFrames (or to files
and back); :mod:`tessera.llm.queries` applies them to whole tables.
"""
