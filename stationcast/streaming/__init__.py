"""Structured Streaming jobs and the station-day tables they merge into."""
