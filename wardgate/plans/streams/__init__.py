"""The streaming jobs, run on a replay of the stored tables."""
