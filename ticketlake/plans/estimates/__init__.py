"""Fast approximate queries."""
