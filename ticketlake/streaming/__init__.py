"""Long-running jobs: publishing, ingestion, monitoring and live tables."""
