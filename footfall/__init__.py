"""E-commerce web analytics on Spark: load raw exports into bronze, validated silver and gold tables."""

__version__ = "0.1.0"
