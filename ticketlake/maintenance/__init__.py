"""Maintenance jobs that build and refresh tables derived from the lake."""
