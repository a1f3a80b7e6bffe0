"""Corpus preparation for language-model training: one module per operator.

Nothing else in the library imports this package.
"""
