"""Readers for data lake files, named tables, databases and directory trees, plus the source catalog."""
