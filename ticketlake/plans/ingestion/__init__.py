"""Ingestion from the topic into the lake."""
