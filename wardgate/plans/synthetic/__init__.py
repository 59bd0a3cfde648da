"""Synthetic tables, change feeds and batches for load tests."""
