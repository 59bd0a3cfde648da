"""Initial loads and their outputs."""
