"""Reports, table maintenance and streaming tables for relational data, on Apache Spark."""

__version__ = "0.1.0"
