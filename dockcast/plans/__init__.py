"""End-to-end jobs composed from the operators: ingest, forecast, compare."""
