"""Team workload and client activity reports."""
