"""Marketing channel analytics on Apache Spark: builds validated daily fact tables from web sessions and ad spend."""

__version__ = "0.1.0"
