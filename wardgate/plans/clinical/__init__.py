"""Reports across the clinical sources."""
