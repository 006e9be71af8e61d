"""End-to-end batch jobs that validate a request, process it, write the outputs and record the outcome."""
