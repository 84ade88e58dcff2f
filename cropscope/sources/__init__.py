"""Readers and writers: typed ingest of raw tables, quarantine, CSV and shapefile exchange."""
