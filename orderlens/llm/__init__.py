"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Every operator takes a DataFrame and
column names, reads only the columns it names (so other columns may have any names), and
returns a new DataFrame.
"""
