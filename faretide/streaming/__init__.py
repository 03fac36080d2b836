"""Incremental jobs, mostly built on Structured Streaming.

Each job processes the files that have arrived in its source directory since the last run, then
stops. There are no watermarks, so late-arriving fares are never dropped. Spark retries an
interrupted batch, so every table update is idempotent.
"""
