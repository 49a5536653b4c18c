"""Structured Streaming jobs: login ingestion, device sightings, hourly province counts, order
velocity alerts, latest notes and instalment merges, each restartable from its checkpoint."""
