"""Ingest deliveries of raw text files into the stored tables."""
