"""Reusable DataFrame operators.

Each operator is a function from DataFrames (and column names and constants)
to a DataFrame.  They never collect data to the driver; every one of them is
planned by Catalyst from built-in expressions.
"""
