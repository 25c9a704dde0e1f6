"""Preparing text corpora for language-model training: extraction, quality
and safety filters, deduplication, decontamination, tokenising and packing.

Each module holds one operator over DataFrames; ``queries`` runs them over a
folder of tables. Nothing else in the library imports this package.
"""
