"""Preparation of training text: filtering, deduplication, redaction, mixing and packing.

Every module holds one operator that takes DataFrames and returns DataFrames;
``jobs`` applies them to the landed text tables of one folder.
"""
