"""Declarative extraction and load specs, and the functions that build DataFrames from them."""
