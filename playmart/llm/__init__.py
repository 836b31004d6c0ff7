"""Operators that prepare a text corpus for training language models.

Every operator takes DataFrames and returns a DataFrame; ``playmart.llm.jobs``
runs each over the tables of an input folder. Nothing else in the library
imports this package.
"""
