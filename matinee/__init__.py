"""Matinee: viewing-event analytics for a video service, built on PySpark."""

__version__ = "0.1.0"
