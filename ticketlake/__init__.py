"""Publish, ingest, route and reconcile support tickets on Apache Spark."""

__version__ = "0.1.0"
