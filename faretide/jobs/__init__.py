"""Batch jobs that read from source locations and write results to output locations."""
