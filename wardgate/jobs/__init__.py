"""Batch jobs that take DataFrames, write under an output root and are safe to rerun."""
