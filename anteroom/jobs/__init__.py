"""Batch jobs: each takes DataFrames and an output folder, validates its inputs and publishes one run."""
