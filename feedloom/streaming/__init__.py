"""Structured Streaming jobs: event counts, tag counts and request ingestion."""
