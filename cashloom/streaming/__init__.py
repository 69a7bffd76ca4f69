"""Structured Streaming over the landing area: typed ingest and report refresh."""
