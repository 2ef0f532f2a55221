"""Reconciliation of confirmed sends against stored data."""
