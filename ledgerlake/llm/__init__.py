"""Operators that turn raw web text into training data for language models.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to a folder of tables. Results carry the columns asked for in a ``doc``
struct, so columns of the input never clash with those an operator adds.
"""
