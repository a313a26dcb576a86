"""Preparing text corpora for language-model training.

Every module holds one operator and the job that applies it to a whole table.
The rest of the library does not depend on this package.
"""
