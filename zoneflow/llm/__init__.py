"""Preparation of text corpora for language-model training.

Sharding, exact and near duplicates, repeated passages, source mixing, toxicity,
token files, sequence packing and chat formatting. Every operator takes and returns
DataFrames; ``queries`` applies each to the whole of its intended table.
"""
