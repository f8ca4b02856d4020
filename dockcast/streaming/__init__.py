"""Structured Streaming jobs: continuous ingest and ten-minute forecasting."""
