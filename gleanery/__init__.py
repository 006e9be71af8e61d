"""Gleanery extracts, loads, validates and protects records and drive documents with Apache Spark."""

__version__ = "0.1.0"
