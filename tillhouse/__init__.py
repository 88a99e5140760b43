"""Load, clean and analyse a retailer's sales star schema with Apache Spark."""

__version__ = "0.1.0"
