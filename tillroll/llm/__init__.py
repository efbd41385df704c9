"""Operators that prepare text for training language models.

Every operator takes DataFrames and column names and returns a DataFrame with
its own fixed columns (or the input's rows, filtered), so extra columns and
clashing names in the input do no harm.  ``queries`` applies the operators to
the tables of a folder.
"""
