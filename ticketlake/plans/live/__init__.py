"""Live tables maintained by streaming queries."""
