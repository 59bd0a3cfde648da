"""Tables and version histories built from change data."""
