"""Text preparation for training data: filtering, de-duplication, mixing, encoding and layout.

Every operator takes and returns DataFrames and selects its input columns first, so extra
columns of any name do no harm. ``jobs`` applies the operators to whole tables.
"""
