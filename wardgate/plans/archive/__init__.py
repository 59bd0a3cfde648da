"""Audits and maintenance of the envelope archive."""
