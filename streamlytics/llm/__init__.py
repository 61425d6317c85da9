"""Preparation of training text: deduplication, filtering, decontamination, mixing and token accounting.

Each module holds one operator, a function from DataFrames to a DataFrame, and
the queries that apply it to whole tables in a folder.
"""
