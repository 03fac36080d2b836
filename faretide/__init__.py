"""Airfare analytics on Apache Spark: from daily price snapshots to Buy/Wait advice."""

__version__ = "0.1.0"
