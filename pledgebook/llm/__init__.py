"""Spark operators that turn a web crawl into training data for language models.

Each operator takes and returns DataFrames. :mod:`pledgebook.llm.queries` applies them to a
directory of tables. Nothing else in the library depends on this package.
"""
