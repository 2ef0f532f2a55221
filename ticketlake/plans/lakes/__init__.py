"""Lake health checks and maintenance."""
