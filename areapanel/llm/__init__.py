"""Operators that turn a raw crawl into training data for language models.

Each module holds one operator as a function from DataFrames to DataFrames;
:mod:`areapanel.llm.queries` applies them to a folder of tables.  Nothing
outside this package imports it.
"""
