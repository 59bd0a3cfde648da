"""Data quality and lineage reports."""
