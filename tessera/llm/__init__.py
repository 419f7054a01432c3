"""Preparing text corpora for language-model training.

Deduplication, decontamination, filtering, scrubbing and packing of documents.  Each
module holds one operator with a general interface over DataFrames, and a thin query that
applies it to the ``documents`` table of a data folder.
"""
