"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this subpackage. Operators that annotate rows keep all input
columns, but overwrite any that have the same name as an output column.
"""
