"""Operators that turn a text corpus into training data for a language model.

Nothing else in the library depends on this package. Its README lists the operators.
"""
