"""A retail data warehouse on Spark that loads raw files into bronze, silver and gold layers."""

__version__ = "0.1.0"
