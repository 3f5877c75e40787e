"""Preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrame to DataFrame that
takes the columns it needs by name and ignores all others, so extra columns
never clash with its own.  ``queries`` applies the operators to whole tables.
Nothing else in the library imports this subpackage.
"""
