"""Preparing text and embedding collections for language-model training.

Each module holds one operator: near-duplicate and repeated-line removal, quality, language and
licence classifiers, URL rules, source mixing, sequence packing and vector search. `jobs` applies
them to the tables of a folder. Nothing else in the library imports this package.
"""
