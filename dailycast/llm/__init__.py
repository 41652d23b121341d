"""Preparation of training text: filters, deduplication, search, packing and tokens.

Each module holds one operator, which takes and returns DataFrames. ``queries``
applies them to the tables of a data folder.
"""
