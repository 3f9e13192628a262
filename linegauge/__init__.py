"""Quality analytics for a vehicle plant's inspection logs, on Apache Spark."""

__version__ = "0.1.0"
