"""Structured Streaming jobs: ingest, relay, monitor and reroute."""
