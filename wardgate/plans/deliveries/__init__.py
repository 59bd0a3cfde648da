"""Queries over the CSV files delivered by the labs."""
