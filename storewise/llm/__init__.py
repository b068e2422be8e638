"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions on DataFrames; :mod:`storewise.llm.queries` applies
them to the tables of a data folder.
"""
