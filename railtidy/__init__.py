"""Cleaning, auditing and exploration of rail punctuality reports on Apache Spark."""

__version__ = "0.1.0"
