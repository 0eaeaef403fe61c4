"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes DataFrames and column names; ``jobs`` applies
them to the tables of a data folder. A result column replaces an input column of the same
name, whatever its case, so extra columns can never make a result ambiguous.
"""
