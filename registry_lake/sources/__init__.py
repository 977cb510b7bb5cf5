"""Scans and sinks: raw CSV shards, ZIP archives, file listings, index pages."""
