"""Search and maintain very large tables of documents with Spark."""

__version__ = "0.1.0"
