"""Batch jobs: each takes DataFrames and an output folder, and is safe to stop and rerun."""
