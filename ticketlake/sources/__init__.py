"""Readers and writers for input tables, topics, lakes, audits and stored results."""
