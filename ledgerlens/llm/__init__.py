"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. ``jobs`` runs each of them over a
folder of tables; ``corpus_pipeline`` at the repository top chains five.
"""
