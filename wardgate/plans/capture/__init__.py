"""Change data capture (CDC) runs and health checks."""
