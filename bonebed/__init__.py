"""Profiling, cleaning, warehousing and analysis of fossil occurrence records on Apache Spark."""

__version__ = "0.1.0"
