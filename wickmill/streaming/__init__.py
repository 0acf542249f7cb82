"""Restartable Structured Streaming jobs. Each takes input streams and an output directory."""
