"""Models trained on feed data using Spark ML and grouped statistics."""
