"""Alluvia: change data capture (CDC) on Spark, from raw change batches to business tables."""

__version__ = "0.1.0"
