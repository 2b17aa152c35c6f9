"""The insert-only warehouse, the feed history tables, and the jobs that load them."""
