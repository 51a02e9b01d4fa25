"""Structured Streaming jobs: the model-call log, chart requests and panel downloads as streams."""
