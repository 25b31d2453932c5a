"""Structured Streaming jobs: batch ingestion and change application that survive restarts."""
