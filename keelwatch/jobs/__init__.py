"""Batch jobs: each takes its inputs and a destination, and writes its results there."""
