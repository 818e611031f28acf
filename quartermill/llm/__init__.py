"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Each documents how it handles nulls, empty text and duplicate
rows. All accept empty input and ignore extra columns, regardless of their names. Nothing outside
this package depends on it.
"""
