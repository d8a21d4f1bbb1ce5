"""Preparing text corpora for language-model training: cleaning, de-duplication, mixing, packing.

Each module holds one operator with its own interface; ``jobs`` runs them
over a folder of tables.
"""
