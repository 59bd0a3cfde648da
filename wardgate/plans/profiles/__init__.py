"""Profiles of the sources and comparisons of their distributions."""
