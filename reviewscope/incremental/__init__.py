"""Materialised tables that are updated incrementally from batches of changes instead of being rebuilt."""
