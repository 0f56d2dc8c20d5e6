"""Preparing text for training language models: filters, de-duplication, tokens, packing.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any other
columns) and returns a DataFrame. ``queries`` applies each of them to the tables of
a data folder. Nothing outside this package imports it.
"""
