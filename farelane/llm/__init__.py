"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to whole tables under a folder. Nothing outside this
subpackage depends on it.
"""
