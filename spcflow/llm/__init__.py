"""Training-data preparation over tables of documents, pages and vectors.

Each module holds one operator that takes DataFrames and returns a DataFrame; ``jobs`` reads the
tables and applies the operators with production parameters. Nothing outside this package
imports it.
"""
