"""The jobs: dataset loads, analytics, ingestion and history tables."""
