"""Topic health checks."""
