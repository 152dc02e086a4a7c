"""Structured Streaming jobs: on-arrival checks, audit capture, live summary."""
