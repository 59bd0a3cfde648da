"""Reports on the telemetry of earlier runs."""
