"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames with a key and a text column and returns a
DataFrame; ``jobs`` holds the ready-made jobs over a folder of tables. Nothing
else in the library depends on this subpackage.
"""
