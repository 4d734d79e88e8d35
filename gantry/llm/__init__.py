"""Preparation of text corpora for training language models.

Cleaning, near-duplicate removal, tokenization, packing and sharding of document
collections, as Spark jobs over DataFrames. Nothing else in the library imports
this subpackage. Operators that tokenize take the path of a tokenizer file, which
must exist on every executor.
"""
