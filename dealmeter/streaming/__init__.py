"""Structured Streaming jobs: requests, envelope intake, current state, order waits, tiers."""
