"""Batch jobs that read input, apply operators, write the result and report counts."""
