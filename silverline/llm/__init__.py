"""Operators that turn crawled text into training data.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to the corpus tables of a folder.
"""
