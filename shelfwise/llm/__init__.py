"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames.  Heavy per-text work runs in
Arrow batches with numpy; Spark does all grouping, joining and sorting.
"""
