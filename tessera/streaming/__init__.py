"""Structured Streaming jobs over the sighting, edit and upload feeds."""
