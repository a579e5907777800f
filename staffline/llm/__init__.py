"""Preparing text corpora for language-model training: de-duplication,
scoring, decontamination, archives, sharding, packing and filtering.

Every operator takes a DataFrame and column names and returns a DataFrame.
``jobs`` applies them to a folder of tables.
"""
