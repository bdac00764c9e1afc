"""Readers, ingest with quarantine, export and sinks."""
