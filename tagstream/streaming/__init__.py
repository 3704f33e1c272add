"""Structured Streaming jobs, sinks and the enrichment against held versions."""
