"""Table schemas, readers and writers, and the JSON Lines formats of bulk and multi-search requests."""
