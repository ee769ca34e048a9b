"""Whole jobs composed from the operators, and size-checked physical choices."""
