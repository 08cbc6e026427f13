"""Operators for preparing text as language-model training data.

Each module holds one operator with its own general interface, and a report that
applies it to the tables of a folder. Nothing else in the library imports them.
"""
