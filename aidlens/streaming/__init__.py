"""Structured Streaming jobs: payment lines and snapshot publications as they arrive."""
