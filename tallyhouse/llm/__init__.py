"""Preparation of text for language-model training, as Spark jobs over document, page and vector tables.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to a folder of tables.
"""
