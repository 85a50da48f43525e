"""Prepare text corpora for language-model training: filtering, deduplication, mixing, packing.

Operators take documents as a DataFrame with an integer `doc_id` and a `text` column. Other columns
never affect the result, regardless of their names, unless an operator is configured to read them.
"""
