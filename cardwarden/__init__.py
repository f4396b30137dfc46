"""Spark jobs for a bank's card data warehouse and fraud report."""

__version__ = "0.1.0"
