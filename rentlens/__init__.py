"""Rental-market and workforce analytics on PySpark: ingest, load, model, test and analyse."""

__version__ = "0.1.0"
