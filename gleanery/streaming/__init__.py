"""Structured Streaming jobs that drain a queue and resume after a restart without data loss or duplicates."""
