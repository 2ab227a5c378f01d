"""Structured Streaming jobs: newly arrived deliveries into bronze."""
